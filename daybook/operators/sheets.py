"""Fetched worksheet grids: newest fetch, header promotion and typing.

A grid is one fetch of a worksheet: ``values[0]`` is the header and every
later element a data row. Column order differs between sheets, headers may
change case, and rows can be short. Grids carry whole worksheets, so the
newest fetch is chosen on the small key columns first and the arrays are
only read for the winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import (
    normalise_weather,
    parse_log_date,
    parse_number,
    weekday_label,
    weekday_name,
)
from daybook.operators.basic import select_worksheet

SHEET_KEY = ("person_id", "workbook", "worksheet")
SHEET_FIELDS = ("date", "rating", "hrs_outside", "workout_bool", "day_of_week", "weather")


def newest_grids(grids: DataFrame) -> DataFrame:
    """Only the latest fetch (then larger grid_id) of each worksheet."""
    winners = (grids.groupBy(*SHEET_KEY)
               .agg(F.max_by("grid_id", F.struct("fetched_at", "grid_id")).alias("grid_id"))
               .select("grid_id"))
    return grids.join(winners, "grid_id", "left_semi")


def header_names() -> F.Column:
    """The header row's names, trimmed and lower-cased."""
    return F.transform(F.get(F.col("values"), 0), lambda x: F.lower(F.trim(x)))


def grid_cells(grids: DataFrame) -> DataFrame:
    """One row per data row with the raw cell of each known column (NULL when
    the header lacks it or the row is short) and row_pos from 1."""
    positions = {f: F.array_position(F.col("_header"), f) for f in SHEET_FIELDS}
    rows = (grids.select("grid_id", "person_id", "fetched_at", header_names().alias("_header"),
                         F.posexplode("values").alias("row_pos", "_row"))
            .where(F.col("row_pos") > 0))
    cells = {f: F.when(p > 0, F.get(F.col("_row"), (p - 1).cast("int")))
             for f, p in positions.items()}
    return rows.select("grid_id", "person_id", "fetched_at",
                       F.col("row_pos").cast("int").alias("row_pos"),
                       *[c.alias(f"raw_{f}") for f, c in cells.items()])


def open_worksheet(grids: DataFrame, person_id: int, workbook: str, worksheet: str) -> DataFrame:
    """Every cell of the newest fetch of one worksheet, with its column's name.

    Texts are unchanged. Short rows are filled with nulls, and cells beyond the
    header are left out. Columns with equal names differ in column_pos.
    """
    newest = (select_worksheet(grids, workbook, worksheet)
              .where(F.col("person_id").eqNullSafe(person_id))
              .orderBy(F.desc("fetched_at"), F.desc("grid_id")).limit(1))
    rows = (newest.select("grid_id", F.get("values", F.lit(0)).alias("_header"),
                          F.posexplode("values").alias("row_pos", "_row")).where("row_pos > 0")
            .select("grid_id", "row_pos", "_row", F.posexplode("_header").alias("_at", "column_name")))
    return rows.select("grid_id", "row_pos", (F.col("_at") + 1).alias("column_pos"), "column_name",
                       F.get("_row", F.col("_at")).alias("value"))


def type_grid_rows(cells: DataFrame) -> DataFrame:
    """Dashboard typing of worksheet rows; weekday from the sheet's label,
    else from the date."""
    date = parse_log_date("raw_date")
    return cells.select(
        "grid_id", "person_id", "row_pos", "fetched_at",
        date.alias("date"),
        F.coalesce(weekday_label("raw_day_of_week"), weekday_name(date)).alias("day_of_week"),
        parse_number("raw_rating").alias("rating"),
        F.coalesce(parse_number("raw_workout_bool"), F.lit(0.0)).alias("workout_bool"),
        F.coalesce(parse_number("raw_hrs_outside"), F.lit(0.0)).alias("hrs_outside"),
        normalise_weather("raw_weather").alias("weather"))


def sheet_log(grids: DataFrame) -> DataFrame:
    """Typed rows of the newest fetch of every worksheet."""
    return type_grid_rows(grid_cells(newest_grids(grids)))


def header_drift(grids: DataFrame) -> DataFrame:
    """Fetches whose header column set differs from the previous fetch of
    the same worksheet, with the names added and removed."""
    fetches = grids.select(*SHEET_KEY, "grid_id", "fetched_at",
                           F.array_sort(F.array_distinct(header_names())).alias("cols"))
    order = Window.partitionBy(*SHEET_KEY).orderBy("fetched_at", "grid_id")
    prev = (fetches.withColumn("previous_grid_id", F.lag("grid_id").over(order))
            .withColumn("prev_cols", F.lag("cols").over(order)))
    return (prev.where(F.col("previous_grid_id").isNotNull()
                       & ~F.col("cols").eqNullSafe(F.col("prev_cols")))
            .select("grid_id", "person_id", "workbook", "worksheet", "previous_grid_id",
                    F.array_sort(F.array_except("cols", "prev_cols")).alias("added"),
                    F.array_sort(F.array_except("prev_cols", "cols")).alias("removed")))


def first_row_per_day(sheet: DataFrame) -> DataFrame:
    """Per person and non-null date, the sheet row with the smallest row_pos
    (ties: smaller grid_id)."""
    payload = [c for c in sheet.columns if c not in ("person_id", "date")]
    best = F.min_by(F.struct(*payload), F.struct("row_pos", "grid_id"))
    return (sheet.where(F.col("date").isNotNull()).groupBy("person_id", "date")
            .agg(best.alias("_b")).select("person_id", "date", "_b.*"))
