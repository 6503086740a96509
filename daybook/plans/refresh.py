"""Publishing and incremental jobs: the dashboard's tables, the restartable
log refresh and the page upsert."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import weekday_name
from daybook.operators import changelog, dailylog, kpi, pages, totals, upsert
from daybook.session import new_run_id, run_dir, work_dir
from daybook.plans.daily import KPI_CARDS_SQL
from daybook.sources import publish, read_table


def refresh_log(spark: SparkSession, data_dir: str, store: str, exported_before=None) -> bool:
    """One run of the incremental refresh: merge the daily log exports with
    lines not applied yet (optionally only those exported before a time) and
    append the resulting day rows to the stored log's change log. Returns
    False when there was nothing new.

    The ledger holds each export with its number of lines, so an export is
    applied again when more of its lines arrive. Finding them reads the id
    column alone. ``changelog.compact_log`` shortens the log when a schedule
    asks for it."""
    rows = read_table(spark, data_dir, "log_rows")
    exports = read_table(spark, data_dir, "log_exports").where(F.col("kind") == "daily_log")
    if exported_before is not None:
        exports = exports.where(F.col("exported_at") < F.lit(exported_before))

    def changes(run_id: str, new_ids: DataFrame) -> DataFrame:
        fresh = new_ids.select(F.split_part("id", F.lit(":"), F.lit(1)).cast("long").alias("export_id"))
        low, high = fresh.agg(F.min("export_id"), F.max("export_id")).first()
        meta = (exports.join(fresh, "export_id", "left_semi")
                .select("export_id", "person_id", "exported_at"))
        lines = dailylog.data_lines(rows.where(F.col("export_id").between(low, high))).join(
            meta, "export_id")
        return changelog.log_change_rows(dailylog.merge_raw_lines(lines, keep_stamp=True))

    ids = (rows.groupBy("export_id").count().join(exports, "export_id", "left_semi")
           .select(F.concat_ws(":", "export_id", "count").alias("id")))
    return upsert.commit_run(spark, store, ids, [(changelog.LOG_CHANGES, changes, ("bucket",))])


def _cutoffs(df: DataFrame, column: str, parts: int) -> list:
    """Approximate time cut points splitting ``df`` into ``parts`` batches."""
    if parts <= 1:
        return []
    micros = df.select(F.unix_micros(column).cast("double").alias("_t"))
    probs = [i / parts for i in range(1, parts)]
    return [F.timestamp_micros(F.lit(int(v))) for v in micros.approxQuantile("_t", probs, 0.001)]


def incremental_log_refresh(spark: SparkSession, data_dir: str, store: str | None = None,
                            runs: int = 3) -> DataFrame:
    """Bring the stored merged log up to date in ``runs`` successive runs
    (exports split by export time) plus a final run that finds nothing new;
    return the stored table. Each run only reads exports not applied yet."""
    store = store or run_dir(spark, "incremental_log_refresh")
    exports = read_table(spark, data_dir, "log_exports").where(F.col("kind") == "daily_log")
    for cut in _cutoffs(exports, "exported_at", runs):
        refresh_log(spark, data_dir, store, exported_before=cut)
    refresh_log(spark, data_dir, store)
    refresh_log(spark, data_dir, store)
    return changelog.current_log(spark, store).drop("exported_at")


def upsert_pages(spark: SparkSession, responses: DataFrame, store: str) -> bool:
    """Append the latest versions found in not-yet-applied saved responses
    to the page change log."""
    def changes(run_id: str, new_ids: DataFrame) -> DataFrame:
        batch = responses.join(new_ids.withColumnRenamed("id", "response_id"), "response_id",
                               "left_semi")
        versions = pages.type_versions(pages.flatten(batch))
        return pages.latest_versions(versions).select(*changelog.PAGE_ROW.fieldNames())

    ids = responses.select(F.col("response_id").alias("id"))
    return upsert.commit_run(spark, store, ids, [(changelog.PAGE_CHANGES, changes, ())])


def page_upsert_merge(spark: SparkSession, data_dir: str, store: str | None = None,
                      batches: int = 3) -> DataFrame:
    """Apply saved responses in fetch-time batches to the page table; the
    final table holds the latest version of every page."""
    store = store or run_dir(spark, "page_upsert_merge")
    responses = read_table(spark, data_dir, "page_responses")
    for cut in _cutoffs(responses, "fetched_at", batches):
        upsert_pages(spark, responses.where(F.col("fetched_at") < cut), store)
    upsert_pages(spark, responses, store)
    return changelog.current_pages(spark, store)


def top_weekday(log: DataFrame) -> DataFrame:
    """Per person, the weekday of the logged dates with the most workouts
    (ties: weekday name ascending)."""
    sums = (log.withColumn("day_of_week", weekday_name("date"))
            .groupBy("person_id", "day_of_week").agg(F.sum("workout_bool").alias("_w")))
    best = F.min_by("day_of_week", F.struct(-F.col("_w"), F.col("day_of_week")))
    return sums.groupBy("person_id").agg(best.alias("top_weekday"))


def dashboard_report_publish(spark: SparkSession, data_dir: str,
                             out_root: str | None = None) -> DataFrame:
    """Build and write every table behind the dashboard page for all people,
    and return one summary row per person.

    The merged and typed logs are written first and read back, so the later
    tables reuse them instead of recomputing the merge, and a lost executor
    re-reads them rather than re-running the whole lineage.
    """
    out_root = out_root or os.path.join(work_dir(spark), "dashboard")
    run_id = new_run_id()
    rows = read_table(spark, data_dir, "log_rows")
    exports = read_table(spark, data_dir, "log_exports")
    # Both logs start from the data lines with their person. While these are kept, Spark
    # takes them into both plans, so the lines are shuffled to their exports once.
    lines = dailylog.attach_person(dailylog.data_lines(rows), exports).persist(StorageLevel.DISK_ONLY)
    try:
        log = spark.read.parquet(publish(dailylog.merged_log(rows, exports), out_root,
                                         "daily_log", run_id))
        typed = spark.read.parquet(publish(dailylog.typed_log(rows, exports), out_root,
                                           "typed_log", run_id))
    finally:
        lines.unpersist()
    cards = spark.read.parquet(publish(kpi.kpi_cards(log), out_root, "kpi_cards", run_id))
    publish(log.select("person_id", "date", "rating"), out_root, "rating_series", run_id)
    publish(totals.daily_totals(typed, "hrs_outside"), out_root, "hours_bars", run_id)
    ranking = totals.weekday_ranking(
        totals.weekday_totals(log.withColumn("day_of_week", weekday_name("date"))))
    publish(ranking, out_root, "weekday_ranking", run_id)
    publish(log.where(F.col("rating").isNotNull()).select("person_id", "date", "hrs_outside",
                                                          "rating"),
            out_root, "scatter_points", run_id)
    card = lambda m, c: F.max(F.when(F.col("metric") == m, F.col(c)))
    card_cols = (cards.groupBy("person_id", "anchor_date")
                 .agg(card("rating", "value").alias("rating_value"),
                      card("rating", "delta").alias("rating_delta"),
                      card("hrs_outside", "value").alias("hours_value"),
                      card("hrs_outside", "delta").alias("hours_delta")))
    bad = totals.invalid_date_counts(typed).select("person_id", "invalid_dates")
    days = log.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_days"))
    return (days.join(card_cols, "person_id", "left")
            .join(bad, "person_id", "left")
            .join(top_weekday(log), "person_id", "left")
            .select("person_id", "anchor_date", "rating_value", "rating_delta", "hours_value",
                    "hours_delta", F.coalesce("invalid_dates", F.lit(0).cast("long"))
                    .alias("invalid_dates"), "top_weekday", "n_days"))


# ---------------------------------------------------------------------------
# DuckDB restatements of the same results (tests).

DASHBOARD_REPORT_PUBLISH_SQL = KPI_CARDS_SQL.replace(
    "SELECT person_id, metric, label, cur_avg, pct_change, printf('%.2f', cur_avg) AS value,\n"
    "    printf('%.2f', pct_change) || '%' AS delta\nFROM cards", """
, c AS (
    SELECT person_id, metric, printf('%.2f', cur_avg) AS value,
        printf('%.2f', pct_change) || '%' AS delta FROM cards
), wk AS (
    SELECT person_id, dayname(date) AS dow, sum(workout_bool) AS w FROM merged GROUP BY ALL
), top AS (
    SELECT person_id, arg_min(dow, (-w, dow)) AS top_weekday FROM wk GROUP BY person_id
), bad AS (
    SELECT person_id, count(*) FILTER (WHERE date IS NULL) AS invalid_dates FROM typed
    GROUP BY person_id
), n AS (
    SELECT person_id, max(date) AS anchor_date, count(*) AS n_days FROM merged GROUP BY person_id
)
SELECT n.person_id, n.anchor_date,
    max(c.value) FILTER (WHERE c.metric = 'rating') AS rating_value,
    max(c.delta) FILTER (WHERE c.metric = 'rating') AS rating_delta,
    max(c.value) FILTER (WHERE c.metric = 'hrs_outside') AS hours_value,
    max(c.delta) FILTER (WHERE c.metric = 'hrs_outside') AS hours_delta,
    coalesce(any_value(bad.invalid_dates), 0) AS invalid_dates,
    any_value(top.top_weekday) AS top_weekday, any_value(n.n_days) AS n_days
FROM n LEFT JOIN c USING (person_id) LEFT JOIN bad USING (person_id)
LEFT JOIN top USING (person_id)
GROUP BY n.person_id, n.anchor_date""")
