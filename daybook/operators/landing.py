"""Raw export files of a landing folder: what they hold, and which can be loaded.

People drop daily log CSVs, saved worksheets and saved page responses (both JSON)
into one folder. Some files are cut off, some hold an error message, and some were
delivered before under this or another name. A file is

- ``unreadable`` if its JSON isn't one complete object with the expected list, if a
  worksheet has no header row, or if a CSV has no header line;
- a ``duplicate`` if the person has an earlier file of that kind with equal content;
- ``loaded`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import dailylog, pages, sheets
from daybook.sources.files import csv_lines
from daybook.sources.tables import PAGE_RESULT, SHEET_GRIDS

LOG_FILE, WORKSHEET, PAGE_RESPONSE = "daily_log", "worksheet", "page_response"
ENTRY = ("export_id", "person_id", "date", "rating", "workout_bool", "hrs_outside", "weather")


def json_list(files: DataFrame, kind: str, name: str, items: T.DataType) -> DataFrame:
    """Files of a JSON kind with their list ``name``, null if a file isn't one whole object with it."""
    # Within brackets, text after the object or a second one is noticed too.
    objects = F.from_json(F.concat(F.lit("["), "content", F.lit("]")),
                          T.ArrayType(T.StructType([T.StructField(name, T.ArrayType(items))])))
    return files.where(F.col("kind") == kind).withColumn("_all", objects).withColumn(
        name, F.when(F.size("_all") == 1, F.get("_all", F.lit(0))[name])).drop("_all", "content")


def log_entries(files: DataFrame) -> DataFrame:
    """Typed data lines of the CSV files, and their header lines as rows without values."""
    texts = files.where(F.col("kind") == LOG_FILE)
    lines = (csv_lines(texts.select("export_id", F.col("content").alias("value")))
             .withColumn("_kind", dailylog.line_kind())
             .where(F.col("_kind").isin(dailylog.DATA, dailylog.HEADER)))
    return dailylog.type_lines(lines.join(texts.select("export_id", "person_id"), "export_id")).withColumn(
        "entry", F.col("_kind") == dailylog.DATA).select(*ENTRY, "entry")


def with_headers(entries: DataFrame, readable: DataFrame) -> DataFrame:
    return entries.select(*ENTRY, F.lit(True).alias("entry")).unionByName(
        readable.select("export_id", F.lit(False).alias("entry")), allowMissingColumns=True)


def worksheet_entries(files: DataFrame) -> DataFrame:
    """Typed data rows of the worksheet files, and a row without values per file with a header."""
    grids = json_list(files, WORKSHEET, "values", SHEET_GRIDS["values"].dataType.elementType)
    grids = grids.where(F.get("values", F.lit(0)).isNotNull()).withColumnsRenamed(
        {"export_id": "grid_id", "exported_at": "fetched_at"})
    typed = sheets.type_grid_rows(sheets.grid_cells(grids))
    return with_headers(*(df.withColumnRenamed("grid_id", "export_id") for df in (typed, grids)))


def page_entries(files: DataFrame) -> DataFrame:
    """Typed results of the page responses, and a row without values per readable file."""
    responses = json_list(files, PAGE_RESPONSE, "results", PAGE_RESULT).where("results is not null").withColumnsRenamed(
        {"export_id": "response_id", "exported_at": "fetched_at"})
    typed = pages.type_versions(pages.flatten(responses))
    return with_headers(*(df.withColumnRenamed("response_id", "export_id") for df in (typed, responses)))


def file_entries(files: DataFrame) -> DataFrame:
    """ENTRY columns of every entry of the files. Rows whose ``entry`` is false stand for
    a header, or a readable list; a file without one can't be loaded."""
    return log_entries(files).unionByName(worksheet_entries(files)).unionByName(page_entries(files))


def file_report(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Status, entry counts and date span of every file."""
    date = F.when(F.col("entry"), F.col("date"))
    found = entries.groupBy("export_id").agg(
        F.count_if("entry").alias("entries"), F.count(date).alias("dated_entries"),
        F.min(date).alias("first_date"), F.max(date).alias("last_date"),
        F.count_if(~F.col("entry")).alias("headers")).where("headers > 0")
    known = files.select("export_id", "person_id", "kind", "exported_at", F.sha2("content", 256).alias("content"))
    same = ["person_id", "kind", "content"]
    original = known.groupBy(*same).agg(F.min_by("export_id", F.struct("exported_at", "export_id")).alias("original"))
    status = (F.when(F.col("entries").isNull(), "unreadable")
              .when(F.col("export_id") != F.col("original"), "duplicate").otherwise("loaded"))
    return known.join(original, same).join(found, "export_id", "left").select(
        "export_id", "person_id", "kind", status.alias("status"),
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("entries", "dated_entries")), "first_date", "last_date")
