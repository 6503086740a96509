"""Writing result tables.

Published tables are replaced as a whole by each run. A run writes each table into a
folder of its own (``<root>/<run id>/<table>``), then points the catalog's view of that
name at it. So ``spark.table("daily_log")`` always gives the rows of one complete run,
a rerun of the same input gives the same rows, and a run that stops half-way changes
nothing for readers. Files of earlier runs are left to the retention rules of the store.

The views lie in the session's current database. Those of a session without a
shared catalog end with it.

Append tables, such as change logs, keep all runs side by side
(``<root>/<table>/run_id=<id>``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def publish(df: DataFrame, root: str, table: str, run_id: str) -> str:
    """Replace the published ``table`` by ``df``; return the folder written."""
    path = write_new(df, os.path.join(root, run_id, table))
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT * FROM parquet.`{path}`")
    return path


def append_run(df: DataFrame, root: str, table: str, run_id: str,
               partition_by: tuple[str, ...] = ()) -> str:
    """Add ``df`` as run ``run_id`` of an append table; return the folder written."""
    return write_new(df, os.path.join(root, table, f"run_id={run_id}"), partition_by)


def write_new(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet into a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
