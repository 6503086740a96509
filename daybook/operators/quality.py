"""Data-quality reports over raw daily log files and label spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import normalise_title, normalise_weather, parse_log_date, parse_number
from daybook.operators.dailylog import DATA, EMPTY, HEADER, MARKER, line_kind


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def export_quality(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Per daily log export: line counts by kind, conflicts, typing failures,
    distinct dates and whether the file was delivered twice. Exports with no
    lines get zero counts."""
    kind = line_kind()
    is_data = kind == DATA
    date = parse_log_date("date")
    bad_number = F.lit(False)
    for c in ("rating", "workout_bool", "hrs_outside"):
        bad_number = bad_number | (~_blank(c) & parse_number(c).isNull())
    stats = rows.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(kind == MARKER).alias("marker_lines"),
        F.count_if(kind == HEADER).alias("header_lines"),
        F.count_if(kind == EMPTY).alias("empty_lines"),
        F.count_if(is_data & date.isNull()).alias("bad_dates"),
        F.count_if(is_data & bad_number).alias("bad_numbers"),
        # A set, bounded by the calendar: a second distinct count would make
        # Spark shuffle every line several times.
        F.size(F.collect_set(F.when(is_data, date))).cast("long").alias("distinct_dates"),
        F.count_distinct("line_no").alias("_distinct_lines"))
    daily = exports.where(F.col("kind") == "daily_log").select("export_id", "person_id")
    zero = F.lit(0).cast("long")
    counts = ("lines", "data_lines", "marker_lines", "header_lines", "empty_lines",
              "bad_dates", "bad_numbers", "distinct_dates")
    out = daily.join(stats, "export_id", "left")
    return out.select(
        "export_id", "person_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in counts[:5]],
        F.coalesce(F.col("marker_lines") > 0, F.lit(False)).alias("has_conflict"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in counts[5:]],
        F.coalesce(F.col("lines") > F.col("_distinct_lines"), F.lit(False)).alias("delivered_twice"))


def label_map(data: DataFrame) -> DataFrame:
    """Each raw weather and title spelling with its normalised label and the
    number of data lines using it."""
    def one(column: str, raw: str, norm) -> DataFrame:
        return (data.where(F.col(raw).isNotNull()).groupBy(raw)
                .agg(F.count(F.lit(1)).alias("lines"))
                .select(F.lit(column).alias("column_name"), F.col(raw).alias("raw"),
                        norm(F.col(raw)).alias("normalised"), "lines"))
    return one("weather", "weather", normalise_weather).unionByName(
        one("title", "Title", normalise_title))
