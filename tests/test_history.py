"""History and data-quality jobs: DuckDB restatements and brute-force checks."""

import datetime

import pytest

from daybook.operators import history, identity
from daybook.plans import daily
from daybook.plans import history as h
from daybook.plans.logsql import title_sql, with_merged
from tests.oracle import assert_matches, duck

CASES = [
    (h.logging_streaks, h.LOGGING_STREAKS_SQL),
    (h.missing_days_report, h.MISSING_DAYS_REPORT_SQL),
    (h.late_entries, h.LATE_ENTRIES_SQL),
    (h.export_conflicts, h.EXPORT_CONFLICTS_SQL),
    (h.export_quality_report, h.EXPORT_QUALITY_REPORT_SQL),
    (h.label_normalize_map, h.LABEL_NORMALIZE_MAP_SQL),
    (h.signup_cohort_activity, h.SIGNUP_COHORT_ACTIVITY_SQL),
    (h.rating_anomalies, h.RATING_ANOMALIES_SQL),
    (h.rating_trend_fit, h.RATING_TREND_FIT_SQL),
    (h.person_activity_summary, h.PERSON_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), duck(sf_mid), sql)


def _ema_by_hand(points, alpha=0.3):
    out, e = {}, None
    for key, r in points:
        if r is not None:
            e = r if e is None else alpha * r + (1 - alpha) * e
        out[key] = e
    return out


def test_rating_ema_equals_recurrence(spark, sf_mid):
    got = h.rating_ema(spark, sf_mid).collect()
    rows = daily.merged(spark, sf_mid).select("person_id", "date", "rating").collect()
    want = {}
    for pid in {r.person_id for r in rows}:
        mine = sorted((r.date, r.rating) for r in rows if r.person_id == pid)
        want.update({(pid, d): v for d, v in _ema_by_hand(mine).items()})
    assert len(got) == len(rows)
    for r in got:
        w = want[(r.person_id, r.date)]
        assert (w is None) == (r.ema is None)
        if w is not None:
            assert abs(w - r.ema) <= 1e-9 * abs(w)


def test_ema_long_history_with_gaps(spark):
    # A long made-up series: more rated days than one cycle of exponents,
    # with NULL ratings at the start and in between.
    start = datetime.date(2030, 1, 1)
    pts = []
    for i in range(900):
        r = None if i < 3 or i % 7 == 0 else float(4 + (i * 37 % 61) / 10)
        pts.append((1, start + datetime.timedelta(days=i), r))
    df = spark.createDataFrame(pts, "person_id long, date date, rating double")
    got = {r.date: r.ema for r in history.smoothed_rating(df).collect()}
    want = _ema_by_hand([(d, r) for _, d, r in pts])
    for d, w in want.items():
        assert (w is None) == (got[d] is None)
        if w is not None:
            assert abs(w - got[d]) <= 1e-9 * abs(w)


def _components_by_hand(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_title = {}
    for p, t in edges:
        find(p)
        by_title.setdefault(t, []).append(p)
    for people in by_title.values():
        for q in people[1:]:
            a, b = find(people[0]), find(q)
            parent[max(a, b)] = min(a, b)
    return {p: find(p) for p in parent}


def test_components_match_union_find(spark):
    # A chain 1-2-3 through two titles, a separate pair 7-8, and a loner 5.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (5, "c"), (8, "d"), (7, "d"),
             (3, "e"), (3, "e")]
    df = spark.createDataFrame(edges, "person_id long, title string")
    got = {r.person_id: (r.group_id, r.group_size) for r in identity.components(df).collect()}
    want = _components_by_hand(edges)
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert got == {p: (g, sizes[g]) for p, g in want.items()}


def test_identity_groups_on_tables(spark, sf_mid):
    got = {r.person_id: (r.group_id, r.group_size)
           for r in h.device_identity_groups(spark, sf_mid).collect()}
    edges = duck(sf_mid).execute(with_merged(f"""
        SELECT DISTINCT e.person_id, {title_sql('k.Title')} AS title
        FROM kinds k JOIN log_exports e USING (export_id)
        WHERE k.line_kind = 'data' AND k.Title IS NOT NULL
        UNION
        SELECT person_id, {title_sql('device_title')} FROM people""")).fetchall()
    edges = [(p, t) for p, t in edges if t]
    want = _components_by_hand(edges)
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert got == {p: (g, sizes[g]) for p, g in want.items()}
