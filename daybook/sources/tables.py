"""Raw export tables, read as Parquet under explicit schemas.

Every text cell is read as a string exactly as exported; typing happens in
separate, null-safe steps. An explicit schema means no inference pass over
the data and a stable plan whatever files are present, and column pruning
and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, TS, D, DB, B = (T.StringType(), T.LongType(), T.TimestampType(),
                      T.DateType(), T.DoubleType(), T.BooleanType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Daily log CSV lines: the six cells as text, numbered by file and line.
LOG_CELLS = ("Title", "date", "rating", "workout_bool", "hrs_outside", "weather")
LOG_ROWS = _struct(("export_id", L), ("line_no", L), *[(c, S) for c in LOG_CELLS])

LOG_EXPORTS = _struct(("export_id", L), ("person_id", L), ("kind", S),
                      ("file_name", S), ("exported_at", TS))

PEOPLE = _struct(("person_id", L), ("display_name", S), ("device_title", S),
                 ("time_zone", S), ("signed_up", D))

SHEET_GRIDS = _struct(("grid_id", L), ("person_id", L), ("workbook", S),
                      ("worksheet", S), ("fetched_at", TS),
                      ("values", T.ArrayType(T.ArrayType(S))))

_RICH_TEXT = T.ArrayType(_struct(("text", _struct(("content", S)))))
_NUMBER = _struct(("number", DB))
PAGE_PROPERTIES = _struct(
    ("Title", _struct(("title", _RICH_TEXT))),
    ("date", _struct(("date", _struct(("start", S))))),
    ("rating", _NUMBER),
    ("workout_bool", _NUMBER),
    ("hrs_outside", _NUMBER),
    ("weather", _struct(("rich_text", _RICH_TEXT))),
)
PAGE_RESULT = _struct(("id", S), ("last_edited_time", S),
                      ("properties", PAGE_PROPERTIES))
PAGE_RESPONSES = _struct(("response_id", L), ("person_id", L),
                         ("database_id", S), ("fetched_at", TS),
                         ("has_more", B), ("next_cursor", S),
                         ("results", T.ArrayType(PAGE_RESULT)))

HABIT_CELLS = ("name", "habit_1", "habit_2", "habit_3", "habit_4", "date",
               "day_score", "stats")
HABIT_ROWS = _struct(("export_id", L), ("line_no", L), *[(c, S) for c in HABIT_CELLS])

# Launch-monitor CSV columns, in file order, as the device names them.
SHOT_CELLS = ("Carry", "TotalDistance", "BallSpeed", "BackSpin", "SideSpin",
              "HLA", "VLA", "Decent", "DistanceToPin", "PeakHeight", "Offline",
              "rawSpinAxis", "rawCarryGame", "rawCarryLM", "Club", "ClubSpeed",
              "Path", "AoA", "FaceToTarget", "FaceToPath", "Lie", "Loft",
              "DynamicLoft", "CR", "HI", "VI", "SmashFactor")
SHOT_ROWS = _struct(("export_id", L), ("line_no", L), *[(c, S) for c in SHOT_CELLS])

LOG_EDITS = _struct(("entity", L), ("seq", L), ("op", S), ("date", D),
                    ("column_name", S), ("new_value", DB))

# Raw files of the landing folder, each with its whole text.
EXPORT_FILES = _struct(("export_id", L), ("person_id", L), ("kind", S), ("file_name", S),
                       ("exported_at", TS), ("content", S))

SCHEMAS: dict[str, T.StructType] = {
    "people": PEOPLE,
    "log_exports": LOG_EXPORTS,
    "log_rows": LOG_ROWS,
    "sheet_grids": SHEET_GRIDS,
    "page_responses": PAGE_RESPONSES,
    "habit_rows": HABIT_ROWS,
    "shot_rows": SHOT_ROWS,
    "log_edits": LOG_EDITS,
    "export_files": EXPORT_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    """Where a raw table lives under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table under its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
