"""Habit and golf jobs against their DuckDB restatements."""

import pytest

from daybook.plans import activities as a
from tests.oracle import assert_matches, duck

CASES = [
    (a.habit_score_audit, a.HABIT_SCORE_AUDIT_SQL),
    (a.habit_date_audit, a.HABIT_DATE_AUDIT_SQL),
    (a.habit_streaks, a.HABIT_STREAKS_SQL),
    (a.habit_weekly_completion, a.HABIT_WEEKLY_COMPLETION_SQL),
    (a.habit_rating_effect, a.HABIT_RATING_EFFECT_SQL),
    (a.habit_transition_rates, a.HABIT_TRANSITION_RATES_SQL),
    (a.habit_next_day_rating, a.HABIT_NEXT_DAY_RATING_SQL),
    (a.shot_metrics, a.SHOT_METRICS_SQL),
    (a.shot_club_summary, a.SHOT_CLUB_SUMMARY_SQL),
    (a.club_gapping, a.CLUB_GAPPING_SQL),
    (a.shot_mishit_flags, a.SHOT_MISHIT_FLAGS_SQL),
    (a.shot_session_summary, a.SHOT_SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", [(a.habit_log_ingest, a.HABIT_LOG_INGEST_SQL),
                                     (a.shot_log_ingest, a.SHOT_LOG_INGEST_SQL)],
                         ids=["habit_log_ingest", "shot_log_ingest"])
def test_writing_job_matches_sql(spark, sf_small, scratch, job, sql):
    assert_matches(job(spark, sf_small, out_root=scratch), duck(sf_small), sql)
