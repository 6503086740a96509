"""Incremental refresh and page upsert: any split, reruns and interrupted
runs give the one-shot result; the dashboard publish writes its tables."""

import datetime
import os

from daybook.operators import dailylog
from daybook.plans import daily, refresh, sources
from daybook.sources import read_table
from daybook.sources.tables import SCHEMAS
from tests.oracle import assert_matches, duck


def test_refresh_in_runs_equals_full_merge(spark, sf_small, scratch):
    out = refresh.incremental_log_refresh(spark, sf_small, store=scratch, runs=4)
    assert_matches(out, duck(sf_small), daily.DAILY_LOG_INGEST_SQL)


def test_page_upsert_any_batches_equals_ingest(spark, sf_mid, scratch):
    out = refresh.page_upsert_merge(spark, sf_mid, store=scratch, batches=5)
    assert_matches(out, duck(sf_mid), sources.PAGE_RESPONSE_INGEST_SQL)


def test_dashboard_publish(spark, sf_small, scratch):
    out = refresh.dashboard_report_publish(spark, sf_small, out_root=scratch)
    assert_matches(out, duck(sf_small), refresh.DASHBOARD_REPORT_PUBLISH_SQL)
    tables = ["kpi_cards", "rating_series", "hours_bars", "weekday_ranking",
              "scatter_points", "typed_log", "daily_log"]
    first = {t: spark.table(t).toPandas() for t in tables}
    refresh.dashboard_report_publish(spark, sf_small, out_root=scratch)
    for t in tables:  # a second run replaces each table by the same rows
        again = spark.table(t).toPandas()
        by = list(again.columns)
        assert len(again) and again.sort_values(by, ignore_index=True).equals(first[t].sort_values(by, ignore_index=True))


def test_dashboard_publish_joins_lines_once(spark, scratch, monkeypatch):
    """Both logs read the joined lines that are kept for them, odd lines included."""
    at = lambda day: datetime.datetime(2030, 1, day)
    # Made-up lines: an export listed twice, one not listed, null cells, an unreadable date.
    lines = [(1, 1, "Pad", "1-Jan-30", "7", "1", "2", "Sunny"), (1, 2, None, "2-Jan-30", None, None, None, None),
             (2, 1, "Pad", "1-Jan-30", "5", "0", "x", "rainy"), (2, 2, "Pad", "someday", "5", "1", "1", None),
             (2, 2, "Pad", "someday", "5", "1", "1", None), (3, 1, "Pad", "3-Jan-30", "4", "1", "1", "Sunny"),
             (None, 1, "Pad", "4-Jan-30", "4", "1", "1", "Sunny"), (1, 3, None, None, None, None, None, None)]
    exports = [(1, 8, "daily_log", "a.csv", at(2)), (2, 8, "daily_log", "b.csv", at(3)),
               (2, 9, "daily_log", "b.csv", at(3)), (None, 9, "daily_log", None, None)]
    for name, rows in (("log_rows", lines), ("log_exports", exports)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            os.path.join(scratch, f"{name}.parquet"))
    plans, publish = {}, refresh.publish

    def noted(df, root, table, run_id):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return publish(df, root, table, run_id)

    monkeypatch.setattr(refresh, "publish", noted)
    refresh.dashboard_report_publish(spark, scratch, out_root=os.path.join(scratch, "out"))
    tables = [read_table(spark, scratch, name) for name in ("log_rows", "log_exports")]
    for name, build in (("daily_log", dailylog.merged_log), ("typed_log", dailylog.typed_log)):
        assert "InMemoryTableScan" in plans[name]
        want = build(*tables)
        assert "InMemoryTableScan" not in want._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(repr, spark.table(name).collect())) == sorted(map(repr, want.collect()))
