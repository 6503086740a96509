"""Daily log jobs: ingest, typed table, quarantine and the dashboard numbers.

Every job re-derives what it needs from the raw tables in one lazy plan, so
Catalyst prunes columns down to the Parquet scan and the merge shuffle runs
once per job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import basic, dailylog, kpi, totals
from daybook.plans.logsql import date_sql, number_sql, with_merged
from daybook.session import new_run_id, work_dir
from daybook.sources import publish, read_table

LOG_COLUMNS = ("person_id", "date", "rating", "workout_bool", "hrs_outside", "weather")


def merged(spark: SparkSession, data_dir: str, keep_stamp: bool = False,
           values: Sequence[str] | None = None) -> DataFrame:
    """The merged daily log (one row per person and day), optionally with only
    some of its ``values``."""
    return dailylog.merged_log(read_table(spark, data_dir, "log_rows"),
                               read_table(spark, data_dir, "log_exports"), keep_stamp, values)


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed data line, bad dates kept as NULL."""
    return dailylog.typed_log(read_table(spark, data_dir, "log_rows"),
                              read_table(spark, data_dir, "log_exports"))


def daily_log_ingest(spark: SparkSession, data_dir: str,
                     out_root: str | None = None) -> DataFrame:
    """Repair, type, normalise and merge all daily log exports.

    Writes two tables under ``out_root`` for this run: ``log_quarantine``
    (data lines whose date cannot be read) and ``daily_log`` (the merged log,
    one row per person and day, newest export winning). Returns the merged
    log as written.
    """
    out_root = out_root or f"{work_dir(spark)}/tables"
    run_id = new_run_id()
    rows = read_table(spark, data_dir, "log_rows")
    exports = read_table(spark, data_dir, "log_exports")
    lines = dailylog.attach_person(dailylog.data_lines(rows), exports)
    quarantine = (lines.where(dailylog.parse_log_date("date").isNull())
                  .select("export_id", "line_no", "person_id", *dailylog.LOG_CELLS))
    publish(quarantine, out_root, "log_quarantine", run_id)
    path = publish(dailylog.merge_raw_lines(lines), out_root, "daily_log", run_id)
    return spark.read.parquet(path)


def typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's typed table: every data line, with its weekday."""
    return typed(spark, data_dir)


def log_row_rejects(spark: SparkSession, data_dir: str,
                    out_root: str | None = None) -> DataFrame:
    """Data lines that lose information when typed, one row per reason.
    Writes them as the table ``log_rejects`` and returns it as written."""
    rows = read_table(spark, data_dir, "log_rows")
    exports = read_table(spark, data_dir, "log_exports")
    lines = dailylog.attach_person(dailylog.data_lines(rows), exports)
    path = publish(dailylog.reject_lines(lines), out_root or f"{work_dir(spark)}/tables",
                   "log_rejects", new_run_id())
    return spark.read.parquet(path)


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: latest 7-day mean rating and its change from the week before."""
    return kpi.week_over_week(merged(spark, data_dir), ["rating"])


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating and hours-outside cards per person, as display text."""
    return kpi.kpi_cards(merged(spark, data_dir)).select(
        "person_id", "metric", "label", "cur_avg", "pct_change", "value", "delta")


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day trailing means of rating and hours, this week and last."""
    return kpi.trailing_mean(merged(spark, data_dir), ["rating", "hrs_outside"],
                             offsets=(0, 7), days=7)


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean of each dashboard metric per person."""
    return totals.column_means(merged(spark, data_dir))


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the first and the latest logged date over all lines."""
    return kpi.latest_dates(typed(spark, data_dir))


def invalid_date_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, data lines and how many have unreadable dates."""
    return totals.invalid_date_counts(typed(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours-outside bar heights per person and date, lines stacked."""
    return totals.daily_totals(typed(spark, data_dir), "hrs_outside")


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged date, the rating card with that date as anchor."""
    return kpi.kpi_history(merged(spark, data_dir), "rating")


def card_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late and corrected entries changed in the weekly rating card: the card
    after each export against the same card from today's log."""
    lines = dailylog.attach_person(dailylog.data_lines(read_table(spark, data_dir, "log_rows")),
                                   read_table(spark, data_dir, "log_exports"))
    return kpi.restatements(lines.select("export_id", "line_no", "person_id", "exported_at",
                                         dailylog.parse_log_date("date").alias("day"),
                                         dailylog.parse_number("rating").alias("rating")))


LOGGER_RANGES = (7, 28, 365)


def loggers_by_range(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     ranges: tuple[int, ...] = LOGGER_RANGES) -> DataFrame:
    """About how many different people logged in the last 7, 28 and 365 days, for each date.

    Writes one sketch per date as the table ``daily_loggers``. All counts come from
    these, so other ranges can be answered later without reading the log.
    """
    sketches = totals.daily_sketches(merged(spark, data_dir))
    stored = spark.read.parquet(publish(sketches, out_root or f"{work_dir(spark)}/tables",
                                        "daily_loggers", new_run_id()))
    return totals.people_in_ranges(stored, ranges)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, rating) points of each person's rating line chart."""
    return merged(spark, data_dir).select("person_id", "date", "rating")


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hours outside, rating) points of each person's scatter chart."""
    return (merged(spark, data_dir)
            .where(F.col("rating").isNotNull() & F.col("hrs_outside").isNotNull())
            .select("person_id", "date", "hrs_outside", "rating"))


DATE_SLICE_FROM = "2026-06-01"
DATE_RANGE = ("2026-03-01", "2026-03-31")


def date_slice(spark: SparkSession, data_dir: str,
               min_date: str = DATE_SLICE_FROM) -> DataFrame:
    """The merged log from ``min_date`` onwards."""
    return basic.date_slice(merged(spark, data_dir), min_date).select(*LOG_COLUMNS)


def date_between(spark: SparkSession, data_dir: str,
                 lo: str = DATE_RANGE[0], hi: str = DATE_RANGE[1]) -> DataFrame:
    """The merged log within [lo, hi], both ends inclusive."""
    return basic.date_between(merged(spark, data_dir), lo, hi).select(*LOG_COLUMNS)


KEYED_UPDATE = ("date", "2026-01-01", "hrs_outside", 0.0)


def keyed_update(spark: SparkSession, data_dir: str, key: str = KEYED_UPDATE[0],
                 key_value: str = KEYED_UPDATE[1], column: str = KEYED_UPDATE[2],
                 value: float = KEYED_UPDATE[3]) -> DataFrame:
    """Set one column on every merged-log row whose key equals a value."""
    log = merged(spark, data_dir).select(*LOG_COLUMNS)
    return basic.keyed_update(log, key, key_value, column, value)


KEY_LOOKUP_TEXT = "March 3, 2026"


def key_lookup(spark: SparkSession, data_dir: str,
               value: str = KEY_LOOKUP_TEXT) -> DataFrame:
    """Lines whose raw date text equals ``value`` exactly (no parsing).

    The equality filter is pushed into the Parquet scan.
    """
    rows = read_table(spark, data_dir, "log_rows")
    return rows.where(F.col("date") == value).select("export_id", "line_no")


def daily_log_versions(spark: SparkSession, data_dir: str,
                       out_root: str | None = None) -> DataFrame:
    """Every version of each logged day with its validity times, from which any
    past state of the log can be rebuilt; writes the version table."""
    out_root = out_root or f"{work_dir(spark)}/tables"
    versions = dailylog.day_versions(read_table(spark, data_dir, "log_rows"),
                                     read_table(spark, data_dir, "log_exports"))
    return spark.read.parquet(publish(versions, out_root, "daily_log_versions", new_run_id()))


def row_slice(spark: SparkSession, data_dir: str, first: int = 0,
              last: int = 5) -> DataFrame:
    """Rows ``first``..``last`` (inclusive) of every repaired export file."""
    rows = read_table(spark, data_dir, "log_rows")
    return (dailylog.repaired_file_rows(rows, last)
            .where(F.col("row_label").between(first, last))
            .select("export_id", "row_label", "line_no", "Title", "date", "rating",
                    "workout_bool", "hrs_outside", "weather"))


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and month: days, mean rating and hours, workouts."""
    return totals.period_means(merged(spark, data_dir), basic.month_floor("date"),
                               "month_start")


def workout_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and ISO week: days logged, workouts and hours outside."""
    return totals.weekly_counts(merged(spark, data_dir))


def weather_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and weather label: days, mean rating and hours outside."""
    return totals.label_means(merged(spark, data_dir), "weather")


def weekday_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and weekday: days, mean rating and workout share."""
    return totals.weekday_rating_means(merged(spark, data_dir))


def daily_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-wide totals per date across all people."""
    return totals.daily_activity(merged(spark, data_dir))


def outdoor_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, Pearson correlation of hours outside and rating."""
    return totals.pearson(scatter_pairs(spark, data_dir), "hrs_outside", "rating")


def kpi_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest weekly rating rises and the ten largest falls."""
    work_dir(spark)
    return kpi.top_movers(week_over_week(spark, data_dir), 10)


# ---------------------------------------------------------------------------
# DuckDB restatements of the same results over the raw tables (tests).

DAILY_LOG_INGEST_SQL = with_merged("SELECT * FROM merged")

WEEK_OVER_WEEK_SQL = with_merged("""
, aged AS (
    SELECT m.*, a.anchor_date, a.anchor_date - m.date AS age
    FROM merged m JOIN (SELECT person_id, max(date) AS anchor_date FROM merged
                        GROUP BY person_id) a USING (person_id)
), means AS (
    SELECT person_id, anchor_date,
        avg(rating) FILTER (WHERE age BETWEEN 0 AND 7) AS cur_avg,
        avg(rating) FILTER (WHERE age BETWEEN 7 AND 14) AS prev_avg
    FROM aged GROUP BY person_id, anchor_date
)
SELECT person_id, anchor_date, cur_avg, prev_avg,
    (cur_avg - prev_avg) / nullif(prev_avg, 0) * 100 AS pct_change
FROM means""")

COLUMN_MEAN_SQL = with_merged("""
SELECT person_id, avg(rating) AS mean_rating, avg(hrs_outside) AS mean_hrs_outside,
    avg(workout_bool) AS mean_workout, count(*) AS n_days
FROM merged GROUP BY person_id""")

LATEST_DATE_SQL = with_merged("""
SELECT person_id, min(date) AS first_date, max(date) AS anchor_date
FROM typed WHERE date IS NOT NULL GROUP BY person_id""")

INVALID_DATE_COUNT_SQL = with_merged("""
SELECT person_id, count(*) AS data_lines, count(*) FILTER (WHERE date IS NULL) AS invalid_dates,
    count(*) FILTER (WHERE date IS NULL) > 0 AS warn
FROM typed GROUP BY person_id""")

DAILY_TOTALS_SQL = with_merged("""
SELECT person_id, date, sum(hrs_outside) AS hrs_outside_total, count(*) AS n_lines
FROM typed WHERE date IS NOT NULL GROUP BY person_id, date""")

METRIC_SERIES_SQL = with_merged("SELECT person_id, date, rating FROM merged")

SCATTER_PAIRS_SQL = with_merged("""
SELECT person_id, date, hrs_outside, rating FROM merged
WHERE rating IS NOT NULL AND hrs_outside IS NOT NULL""")

DATE_SLICE_SQL = with_merged(f"""
SELECT person_id, date, rating, workout_bool, hrs_outside, weather FROM merged
WHERE date >= DATE '{DATE_SLICE_FROM}'""")

DATE_BETWEEN_SQL = with_merged(f"""
SELECT person_id, date, rating, workout_bool, hrs_outside, weather FROM merged
WHERE date BETWEEN DATE '{DATE_RANGE[0]}' AND DATE '{DATE_RANGE[1]}'""")

KEYED_UPDATE_SQL = with_merged(f"""
SELECT person_id, date, rating, workout_bool,
    CASE WHEN date = DATE '{KEYED_UPDATE[1]}' THEN 0.0 ELSE hrs_outside END AS hrs_outside,
    weather FROM merged""")

KEY_LOOKUP_SQL = f"SELECT export_id, line_no FROM log_rows WHERE date = '{KEY_LOOKUP_TEXT}'"

MONTHLY_MEANS_SQL = with_merged("""
SELECT person_id, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS days,
    avg(rating) AS mean_rating, avg(hrs_outside) AS mean_hrs_outside,
    sum(workout_bool) AS workouts
FROM merged GROUP BY ALL""")

WORKOUT_WEEKLY_COUNTS_SQL = with_merged("""
SELECT person_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
    sum(workout_bool) AS workouts, sum(hrs_outside) AS hrs_outside
FROM merged GROUP BY ALL""")

WEATHER_RATING_MEANS_SQL = with_merged("""
SELECT person_id, weather, count(*) AS days, avg(rating) AS mean_rating,
    avg(hrs_outside) AS mean_hrs_outside
FROM merged GROUP BY ALL""")

WEEKDAY_RATING_MEANS_SQL = with_merged("""
SELECT person_id, dayname(date) AS day_of_week, count(*) AS days,
    avg(rating) AS mean_rating, avg(workout_bool) AS workout_share
FROM merged GROUP BY ALL""")

DAILY_ACTIVITY_TOTALS_SQL = with_merged("""
SELECT date, count(DISTINCT person_id) AS loggers, avg(rating) AS mean_rating,
    sum(workout_bool) AS workouts, sum(hrs_outside) AS hrs_outside
FROM merged GROUP BY date""")

TYPED_LOG_SQL = with_merged("""
SELECT export_id, line_no, person_id, date, dayname(date) AS day_of_week, title, rating,
    workout_bool, hrs_outside, weather FROM typed""")

LOG_ROW_REJECTS_SQL = with_merged(f"""
, d AS (
    SELECT k.export_id, k.line_no, e.person_id, k.date AS raw_date, k.rating AS raw_rating,
        k.workout_bool AS raw_workout, k.hrs_outside AS raw_hours
    FROM kinds k LEFT JOIN log_exports e USING (export_id) WHERE k.line_kind = 'data'
)
SELECT export_id, line_no, person_id, 'bad_date' AS reason, raw_date AS raw_value FROM d
WHERE {date_sql('raw_date')} IS NULL
UNION ALL
SELECT export_id, line_no, person_id, 'bad_rating', raw_rating FROM d
WHERE coalesce(trim(raw_rating), '') <> '' AND {number_sql('raw_rating')} IS NULL
UNION ALL
SELECT export_id, line_no, person_id, 'bad_workout', raw_workout FROM d
WHERE coalesce(trim(raw_workout), '') <> '' AND {number_sql('raw_workout')} IS NULL
UNION ALL
SELECT export_id, line_no, person_id, 'bad_hours', raw_hours FROM d
WHERE coalesce(trim(raw_hours), '') <> '' AND {number_sql('raw_hours')} IS NULL""")

_AGED = """
, aged AS (
    SELECT m.*, a.anchor_date, a.anchor_date - m.date AS age
    FROM merged m JOIN (SELECT person_id, max(date) AS anchor_date FROM merged
                        GROUP BY person_id) a USING (person_id)
)"""

# Many card means lie on a rounding tie, so their values are added one by one
# in date order, which fixes the last bit and with it the text.
_ORDERED_MEAN = ("list_reduce(list({v} ORDER BY date) FILTER ({w} AND {v} IS NOT NULL),"
               " lambda a, b: a + b) / nullif(count({v}) FILTER (WHERE {w}), 0)")

KPI_CARDS_SQL = with_merged(_AGED + f"""
, means AS (
    SELECT person_id, 'rating' AS metric, '7-Day Average Rating' AS label,
        {_ORDERED_MEAN.format(v='rating', w='age BETWEEN 0 AND 7')} AS cur_avg,
        {_ORDERED_MEAN.format(v='rating', w='age BETWEEN 7 AND 14')} AS prev_avg
    FROM aged GROUP BY person_id
    UNION ALL
    SELECT person_id, 'hrs_outside', '7-Day Avg Hrs Outside',
        {_ORDERED_MEAN.format(v='hrs_outside', w='age BETWEEN 0 AND 7')},
        {_ORDERED_MEAN.format(v='hrs_outside', w='age BETWEEN 7 AND 14')}
    FROM aged GROUP BY person_id
), cards AS (
    SELECT *, (cur_avg - prev_avg) / nullif(prev_avg, 0) * 100 AS pct_change FROM means
)
SELECT person_id, metric, label, cur_avg, pct_change, printf('%.2f', cur_avg) AS value,
    printf('%.2f', pct_change) || '%' AS delta
FROM cards""")

TRAILING_MEAN_SQL = with_merged(_AGED + """
, m AS (SELECT person_id, anchor_date, age, 'rating' AS metric, rating AS v FROM aged
        UNION ALL
        SELECT person_id, anchor_date, age, 'hrs_outside', hrs_outside FROM aged),
o AS (SELECT unnest([0, 7]) AS offset_days)
SELECT person_id, metric, CAST(offset_days AS INTEGER) AS offset_days, anchor_date,
    avg(v) FILTER (WHERE age BETWEEN offset_days AND offset_days + 7) AS mean_value,
    count(v) FILTER (WHERE age BETWEEN offset_days AND offset_days + 7) AS n_rows
FROM m CROSS JOIN o GROUP BY person_id, metric, offset_days, anchor_date""")

KPI_HISTORY_SQL = with_merged("""
, h AS (
    SELECT person_id, date,
        avg(rating) OVER (PARTITION BY person_id ORDER BY date
            RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS cur_avg,
        avg(rating) OVER (PARTITION BY person_id ORDER BY date
            RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING) AS prev_avg
    FROM merged
)
SELECT person_id, date, cur_avg, prev_avg,
    (cur_avg - prev_avg) / nullif(prev_avg, 0) * 100 AS pct_change FROM h""")

ROW_SLICE_SQL = with_merged("""
, firsts AS (
    SELECT export_id, min(line_no) AS line_no, Title, date, rating, workout_bool,
        hrs_outside, weather
    FROM kinds WHERE line_kind = 'data'
    GROUP BY export_id, Title, date, rating, workout_bool, hrs_outside, weather
)
SELECT export_id, row_label, line_no, Title, date, rating, workout_bool, hrs_outside, weather
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY export_id ORDER BY line_no) - 1 AS INTEGER)
          AS row_label FROM firsts)
WHERE row_label BETWEEN 0 AND 5""")

OUTDOOR_RATING_CORRELATION_SQL = with_merged("""
SELECT person_id, count(*) AS n_pairs,
    CASE WHEN count(*) >= 2 AND var_pop(hrs_outside) > 0 AND var_pop(rating) > 0
         THEN corr(hrs_outside, rating) END AS correlation
FROM merged WHERE rating IS NOT NULL AND hrs_outside IS NOT NULL GROUP BY person_id""")

KPI_TOP_MOVERS_SQL = WEEK_OVER_WEEK_SQL.replace(
    "SELECT person_id, anchor_date, cur_avg, prev_avg,\n"
    "    (cur_avg - prev_avg) / nullif(prev_avg, 0) * 100 AS pct_change\nFROM means", """
, w AS (SELECT person_id, cur_avg, prev_avg,
               (cur_avg - prev_avg) / nullif(prev_avg, 0) * 100 AS pct_change FROM means)
SELECT * FROM (
    SELECT 'up' AS direction,
        CAST(row_number() OVER (ORDER BY pct_change DESC, person_id) AS INTEGER) AS rank,
        person_id, cur_avg, prev_avg, pct_change FROM w WHERE pct_change IS NOT NULL
    UNION ALL
    SELECT 'down', CAST(row_number() OVER (ORDER BY pct_change ASC, person_id) AS INTEGER),
        person_id, cur_avg, prev_avg, pct_change FROM w WHERE pct_change IS NOT NULL)
WHERE rank <= 10""")
