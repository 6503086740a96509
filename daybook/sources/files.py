"""Readers for raw export files: daily log CSVs and saved JSON responses.

The jobs read stored tables; these readers build those tables from the
files people actually export, under explicit schemas (no inference pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import LOG_CELLS, PAGE_RESPONSES, SHEET_GRIDS

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A quoted cell runs to its closing quote, or to the end of a file cut off in it.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)[^,\n]*+'
_CELL = rf"(?:{_QUOTED}|[^,\n]*+)"
_LINE = rf"{_CELL}(?:,{_CELL})*+(?:\n|\z)"
_PARTS = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?(.*)\z'  # inside and after the quotes


def _cell_text(cell: F.Column) -> F.Column:
    """A cell without its quotes; null if that leaves nothing."""
    inside = F.replace(F.regexp_extract(cell, _PARTS, 1), F.lit('""'), F.lit('"'))
    quoted = F.concat(inside, F.regexp_extract(cell, _PARTS, 2))
    return F.nullif(F.when(cell.startswith('"'), quoted).otherwise(cell), F.lit(""))


def read_log_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily log CSV files of a folder as numbered lines (see ``csv_lines``).

    Each file lies in a folder of its own, ``export_id=<number>``, as file
    names are not unique.
    """
    before = spark.conf.get(LISTING)
    # Else Spark lists up to 10,000 folders in a task each.
    spark.conf.set(LISTING, str(4 * spark.sparkContext.defaultParallelism))
    try:
        files = spark.read.schema("value string, export_id long").text(folder, wholetext=True)
    finally:
        spark.conf.set(LISTING, before)
    return csv_lines(files)


def csv_lines(files: DataFrame) -> DataFrame:
    """Lines of CSV texts (export_id, value), in the shape of log_rows.

    Every line counts: headers, conflict markers and empty ones. Cells keep their spaces, and those after the sixth are dropped.
    A byte-order mark that starts a file and an end-of-file mark (Ctrl-Z) that
    ends it are dropped. A file is one person's export and is read whole.
    """
    text = F.regexp_replace("value", r"\A\ufeff|\x1a\z", "")
    # At the end of a text the pattern also matches nothing, which is no line.
    lines = F.filter(F.regexp_extract_all(text, F.lit(_LINE), F.lit(0)), lambda x: x != "")
    # Each cell is taken with the comma before it, so that empty ones count too.
    bare = F.concat(F.lit(","), F.regexp_replace("_line", r"\r?\n\z", ""))
    cells = F.regexp_extract_all(bare, F.lit(f",({_CELL})"), F.lit(1))
    return (files
            .select("export_id", F.posexplode(lines).alias("_at", "_line"))
            .select("export_id", (F.col("_at") + 1).cast("long").alias("line_no"), cells.alias("_cells"))
            .select("export_id", "line_no", *(
                _cell_text(F.get("_cells", F.lit(i))).alias(c) for i, c in enumerate(LOG_CELLS))))


def read_grids_json(spark: SparkSession, path: str) -> DataFrame:
    """Fetched worksheet grids saved as JSON lines, one grid per line."""
    return spark.read.schema(SHEET_GRIDS).json(path)


def read_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved page-database responses as JSON lines, one response per line."""
    return spark.read.schema(PAGE_RESPONSES).json(path)
