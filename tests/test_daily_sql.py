"""Daily log jobs against their DuckDB restatements on generated tables."""

import pytest

from daybook.plans import daily
from tests.oracle import assert_matches, duck

CASES = [
    (daily.week_over_week, daily.WEEK_OVER_WEEK_SQL),
    (daily.column_mean, daily.COLUMN_MEAN_SQL),
    (daily.latest_date, daily.LATEST_DATE_SQL),
    (daily.invalid_date_count, daily.INVALID_DATE_COUNT_SQL),
    (daily.daily_totals, daily.DAILY_TOTALS_SQL),
    (daily.metric_series, daily.METRIC_SERIES_SQL),
    (daily.scatter_pairs, daily.SCATTER_PAIRS_SQL),
    (daily.date_slice, daily.DATE_SLICE_SQL),
    (daily.date_between, daily.DATE_BETWEEN_SQL),
    (daily.keyed_update, daily.KEYED_UPDATE_SQL),
    (daily.key_lookup, daily.KEY_LOOKUP_SQL),
    (daily.monthly_means, daily.MONTHLY_MEANS_SQL),
    (daily.workout_weekly_counts, daily.WORKOUT_WEEKLY_COUNTS_SQL),
    (daily.weather_rating_means, daily.WEATHER_RATING_MEANS_SQL),
    (daily.weekday_rating_means, daily.WEEKDAY_RATING_MEANS_SQL),
    (daily.daily_activity_totals, daily.DAILY_ACTIVITY_TOTALS_SQL),
    (daily.typed_log, daily.TYPED_LOG_SQL),
    (daily.log_row_rejects, daily.LOG_ROW_REJECTS_SQL),
    (daily.kpi_cards, daily.KPI_CARDS_SQL),
    (daily.trailing_mean, daily.TRAILING_MEAN_SQL),
    (daily.kpi_history, daily.KPI_HISTORY_SQL),
    (daily.row_slice, daily.ROW_SLICE_SQL),
    (daily.outdoor_rating_correlation, daily.OUTDOOR_RATING_CORRELATION_SQL),
    (daily.kpi_top_movers, daily.KPI_TOP_MOVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_daily_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), duck(sf_mid), sql)


def test_ingest_writes_and_matches(spark, sf_small, scratch):
    out = daily.daily_log_ingest(spark, sf_small, out_root=scratch)
    assert_matches(out, duck(sf_small), daily.DAILY_LOG_INGEST_SQL)
