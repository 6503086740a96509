"""Edit, worksheet and page jobs against their DuckDB restatements."""

import pytest

from daybook.plans import edits, sources
from tests.oracle import assert_matches, duck

CASES = [
    (edits.edit_count, edits.EDIT_COUNT_SQL),
    (edits.edit_replay, edits.EDIT_REPLAY_SQL),
    (edits.unmatched_edits, edits.UNMATCHED_EDITS_SQL),
    (edits.edit_audit_trail, edits.EDIT_AUDIT_TRAIL_SQL),
    (sources.weekday_totals, sources.WEEKDAY_TOTALS_SQL),
    (sources.weekday_ranking, sources.WEEKDAY_RANKING_SQL),
    (sources.sheet_header_drift, sources.SHEET_HEADER_DRIFT_SQL),
    (sources.sheet_csv_reconcile, sources.SHEET_CSV_RECONCILE_SQL),
    (sources.page_flatten, sources.PAGE_FLATTEN_SQL),
    (sources.page_edit_history, sources.PAGE_EDIT_HISTORY_SQL),
    (sources.source_coverage, sources.SOURCE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), duck(sf_mid), sql)


WRITING = [
    (edits.edit_session_apply, edits.EDIT_SESSION_APPLY_SQL),
    (sources.sheet_grid_ingest, sources.SHEET_GRID_INGEST_SQL),
    (sources.page_response_ingest, sources.PAGE_RESPONSE_INGEST_SQL),
    (sources.multi_source_log_merge, sources.MULTI_SOURCE_LOG_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", WRITING, ids=[c[0].__name__ for c in WRITING])
def test_writing_job_matches_sql(spark, sf_small, scratch, job, sql):
    assert_matches(job(spark, sf_small, out_root=scratch), duck(sf_small), sql)
