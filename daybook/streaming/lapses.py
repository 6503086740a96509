"""Warns when people stop logging, while their export lines stream in.

A person has lapsed if their latest logged date lies more than a week before the current
day. That is the day of the newest export of which any line has arrived, so neither the
machine's clock nor the order of arrival matters.

The stream keeps each person's latest date in its checkpoint and writes it to the store
when it changes. After each batch all people are looked at, as those who lapse are those
who send nothing. An alert is written when it is raised and when it is withdrawn; what the
store has already isn't written again, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions import parse_log_date
from daybook.operators import upsert
from daybook.sources import read_table
from daybook.sources.tables import LOG_ROWS
from daybook.streaming.logstream import run_stream, store_and_checkpoint, stream_rows, table_source

LATEST = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("last_date", T.DateType()),
                       T.StructField("exported_at", T.TimestampType())])
ALERT = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("last_date", T.DateType()),
                      T.StructField("current_day", T.DateType()), T.StructField("raised", T.BooleanType())])


def lapsed_people(latest: DataFrame, days: int = 7) -> DataFrame:
    """person_id, last_date and current_day of all who logged nothing in the last ``days`` days."""
    current = latest.agg(F.to_date(F.max("exported_at")).alias("current_day"))  # one row
    people = latest.where("person_id is not null").groupBy("person_id").agg(F.max("last_date").alias("last_date"))
    return people.crossJoin(F.broadcast(current)).where(F.datediff("current_day", "last_date") > days)


def alert_changes(lapsed: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts to raise or withdraw, given those written so far (with run_id)."""
    last = alerts.groupBy("person_id").agg(F.max_by(F.struct("last_date", "current_day", "raised"), "run_id").alias("a"))
    is_open = last.where("a.raised").select("person_id", "a.*")
    return (lapsed.join(is_open, "person_id", "left_anti").withColumn("raised", F.lit(True))
            .unionByName(is_open.join(lapsed, "person_id", "left_anti").withColumn("raised", F.lit(False))))


def stream_lapse_alerts(spark: SparkSession, data_dir: str, store: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """People who have stopped logging, with the days since their latest date."""
    store, checkpoint = store_and_checkpoint(spark, "stream_lapse_alerts", store)
    exports = read_table(spark, data_dir, "log_exports").select("export_id", "person_id", "exported_at")
    lines = stream_rows(spark, LOG_ROWS, source or table_source(data_dir, "log_rows"), max_files_per_trigger)
    latest = (lines.select("export_id", parse_log_date("date").alias("date")).join(exports, "export_id", "left")
              .groupBy("person_id").agg(F.max("date").alias("last_date"), F.max("exported_at").alias("exported_at")))

    def handler(batch: DataFrame, batch_id: int) -> None:
        def alerts(run_id: str, _ids: DataFrame) -> DataFrame:
            known = upsert.read_appended(spark, store, LATEST, "latest", pending_run=run_id)
            return alert_changes(lapsed_people(known), upsert.read_appended(
                spark, store, ALERT, "alerts", with_run=True)).select(*ALERT.fieldNames())
        upsert.commit_run(spark, store, spark.createDataFrame([(batch_id,)], "id long"), [
            ("latest", lambda run_id, _ids: batch.select(*LATEST.fieldNames()), ()), ("alerts", alerts, ())])

    run_stream(latest, checkpoint, handler, output_mode="update")
    return lapsed_people(upsert.read_appended(spark, store, LATEST, "latest")).select(
        "person_id", "last_date", F.datediff("current_day", "last_date").alias("silent_days"))
