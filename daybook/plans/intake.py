"""The landing folder job: loads new export files into one daily log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import landing, upsert
from daybook.session import new_run_id, run_dir
from daybook.sources import read_table
from daybook.sources.sinks import write_new

LANDING_LOG, QUARANTINE = "landing_log", "landing_quarantine"


def export_folder_intake(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Report on every file of the landing folder, after loading the new ones.

    Appends the typed entries of loaded files to the table ``landing_log`` in
    ``store``, and unreadable files with their text to ``landing_quarantine``. A
    file counts as applied once both are written, so a run after a stop, or on the
    same folder, loads no file twice. ``upsert.read_appended`` reads the tables.
    """
    store = store or run_dir(spark, "export_folder_intake")
    files = read_table(spark, data_dir, "export_files")
    # Files are parsed once; the report and the log both read the result.
    entries = spark.read.parquet(write_new(landing.file_entries(files), os.path.join(store, "_pending", new_run_id())))
    report = spark.read.parquet(write_new(
        landing.file_report(files, entries), os.path.join(store, "_pending", new_run_id())))

    def of_status(rows: DataFrame, new: DataFrame, status: str) -> DataFrame:
        wanted = report.where(F.col("status") == status).join(new.select(F.col("id").alias("export_id")), "export_id")
        return rows.join(wanted.select("export_id"), "export_id", "left_semi")

    upsert.commit_run(spark, store, files.select(F.col("export_id").alias("id")), [
        (LANDING_LOG, lambda run, new: of_status(entries.where("entry").drop("entry"), new, "loaded"), ()),
        (QUARANTINE, lambda run, new: of_status(files, new, "unreadable"), ())])
    return report
