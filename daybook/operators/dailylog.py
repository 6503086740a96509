"""Daily log CSV lines: repair, typing, quarantine and the newest-wins merge.

A daily log export is a CSV file read line by line as text. Besides data
lines it can hold an unresolved merge conflict (marker lines and a second
header, often with a byte-order mark), repeated headers and all-empty lines;
a file delivered twice repeats whole lines. Each person exports the whole
history again now and then, so exports overlap and the newest export that
holds a day is the current truth for that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import (
    normalise_title,
    normalise_weather,
    parse_log_date,
    parse_number,
    strip_bom,
    weekday_name,
)
from daybook.sources.tables import LOG_CELLS

MARKER_PREFIXES = ("<<<<<<<", "=======", ">>>>>>>")

# Line kinds of a daily log file.
MARKER, HEADER, EMPTY, DATA = "marker", "header", "empty", "data"

MERGED_COLUMNS = ("person_id", "date", "title", "rating", "workout_bool",
                  "hrs_outside", "weather", "export_id", "line_no")


def _blank(c):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def line_kind() -> F.Column:
    """Classify a raw line: conflict marker, header, all-empty, or data."""
    title = F.col("Title")
    is_marker = F.lit(False)
    for prefix in MARKER_PREFIXES:
        is_marker = is_marker | title.startswith(prefix)
    is_header = F.trim(strip_bom(title)) == "Title"
    is_empty = F.lit(True)
    for c in LOG_CELLS:
        is_empty = is_empty & _blank(c)
    return (F.when(F.coalesce(is_marker, F.lit(False)), F.lit(MARKER))
            .when(F.coalesce(is_header, F.lit(False)), F.lit(HEADER))
            .when(is_empty, F.lit(EMPTY))
            .otherwise(F.lit(DATA)))


def with_line_kind(rows: DataFrame) -> DataFrame:
    return rows.withColumn("line_kind", line_kind())


def data_lines(rows: DataFrame) -> DataFrame:
    """Only the data lines of raw log rows (markers, headers, empties dropped)."""
    return rows.where(line_kind() == DATA)


def attach_person(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Add person_id and exported_at from each line's export.

    The export table has one small row per file. Spark broadcasts it only
    when its measured size is under the broadcast threshold and otherwise
    shuffles both sides; no hint forces a broadcast of unbounded size.
    """
    meta = exports.select("export_id", "person_id", "exported_at")
    return lines.join(meta, "export_id", "left")


def value_columns() -> dict[str, F.Column]:
    """The dashboard typing of the five value cells (all but the date)."""
    return {
        "title": normalise_title("Title"),
        "rating": parse_number("rating"),
        "workout_bool": F.coalesce(parse_number("workout_bool"), F.lit(0.0)),
        "hrs_outside": F.coalesce(parse_number("hrs_outside"), F.lit(0.0)),
        "weather": normalise_weather("weather"),
    }


def typed_columns() -> dict[str, F.Column]:
    """The dashboard typing of the six cells."""
    return {"date": parse_log_date("date"), **value_columns()}


def type_lines(lines: DataFrame) -> DataFrame:
    """Typed data lines: one row per data line occurrence, bad dates NULL.

    ``lines`` must already be restricted to data lines and carry person_id.
    """
    return lines.withColumns(typed_columns())


def typed_log(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """The dashboard's typed table over every data line (no merging)."""
    typed = type_lines(attach_person(data_lines(rows), exports))
    return typed.select(
        "export_id", "line_no", "person_id", "date",
        weekday_name("date").alias("day_of_week"), "title", "rating",
        "workout_bool", "hrs_outside", "weather")


# (reason, raw cell) pairs checked by the quarantine.
_NUMBER_CHECKS = (("bad_rating", "rating"), ("bad_workout", "workout_bool"),
                  ("bad_hours", "hrs_outside"))


def reject_lines(lines: DataFrame) -> DataFrame:
    """One row per data line and failed check, with the raw cell text.

    A date fails when it is NULL, blank or unreadable; a number fails when it
    is non-blank but unreadable (blank numbers are not rejects).
    """
    checks = [F.struct(F.lit("bad_date").alias("reason"),
                       F.col("date").alias("raw_value"),
                       parse_log_date("date").isNull().alias("failed"))]
    for reason, cell in _NUMBER_CHECKS:
        failed = ~_blank(cell) & parse_number(cell).isNull()
        checks.append(F.struct(F.lit(reason).alias("reason"),
                               F.col(cell).alias("raw_value"),
                               failed.alias("failed")))
    failed = F.filter(F.array(*checks), lambda x: x["failed"])
    return (lines.select("export_id", "line_no", "person_id",
                         F.inline(failed))
            .select("export_id", "line_no", "person_id", "reason", "raw_value"))


def newest_wins(typed: DataFrame, keys: list[str], payload: list[str],
                order: list[F.Column]) -> DataFrame:
    """Keep, per key, the payload of the row that is greatest by ``order``.

    Runs as one aggregation: a partial max_by on every map task collapses
    repeated copies of the same key before the shuffle, so a person whose
    history was exported many times sends at most one row per day per task.
    """
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return (typed.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col("_best")[c].alias(c) for c in payload]))


def merge_raw_lines(lines: DataFrame, keep_stamp: bool = False,
                    values: Sequence[str] | None = None) -> DataFrame:
    """Merge data lines (raw cells, person_id and exported_at attached) into
    one typed row per person and day (with exported_at if ``keep_stamp``).

    Only the date is parsed before the shuffle, since it is part of the key;
    the other cells travel raw and are typed after the merge, on the winning
    rows only and spread over all reduce tasks. Spark can't drop single cells of
    a merged row, so name the ``values`` that are used: rows then hold the person,
    the date and these, and no other cell is shuffled.
    """
    typing = {name: c for name, c in value_columns().items() if values is None or name in values}
    raw_payload = [c for c in LOG_CELLS if c.lower() in typing]
    out = ["person_id", "date", *typing]
    if values is None:
        raw_payload = ["export_id", "line_no", *raw_payload]
        out = list(MERGED_COLUMNS)
    if keep_stamp:
        raw_payload.append("exported_at")
        out.append("exported_at")
    order = [F.col("exported_at"), F.col("export_id"), -F.col("line_no")]
    # Undated lines form their own group per person, dropped after the
    # aggregation, so the date is parsed once instead of again for a filter.
    keyed = lines.withColumn("_day", parse_log_date("date"))
    winners = (newest_wins(keyed, ["person_id", "_day"], raw_payload, order)
               .where(F.col("_day").isNotNull()))
    return (winners.withColumns(typing)
            .withColumnRenamed("_day", "date").select(*out))


def remerge(merged: DataFrame) -> DataFrame:
    """Merge already merged logs again (e.g. a stored log and the merge of
    new exports); both carry exported_at. Same winner rule as the first
    merge, so merging in parts equals merging everything at once."""
    payload = [c for c in merged.columns if c not in ("person_id", "date")]
    order = [F.col("exported_at"), F.col("export_id"), -F.col("line_no")]
    return newest_wins(merged, ["person_id", "date"], payload, order).select(*merged.columns)


def merged_log(rows: DataFrame, exports: DataFrame, keep_stamp: bool = False,
               values: Sequence[str] | None = None) -> DataFrame:
    """The current daily log: repaired, typed, normalised and merged, optionally
    with only some of its ``values``."""
    return merge_raw_lines(attach_person(data_lines(rows), exports), keep_stamp, values)


def day_versions(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Every version of each logged day, with the time from which it held.

    An export's entry for a day is its first line with that date. A new version
    opens when an entry's values differ from those of the export before it, so
    a return to earlier values is a version too. valid_to is null for the last.
    """
    lines = attach_person(data_lines(rows), exports).withColumn("_day", parse_log_date("date"))
    cells = [c for c in LOG_CELLS if c != "date"]
    entries = (newest_wins(lines, ["person_id", "_day", "export_id"], ["exported_at", *cells],
                           [-F.col("line_no")])
               .where(F.col("_day").isNotNull())
               .withColumns(value_columns()).withColumnRenamed("_day", "date"))
    day = Window.partitionBy("person_id", "date").orderBy("exported_at", "export_id")
    values = ("rating", "workout_bool", "hrs_outside", "weather")
    opened = (entries.withColumn("_before", F.lag(F.struct(*values)).over(day))
              .where(~F.struct(*values).eqNullSafe(F.col("_before"))))
    return opened.select(
        "person_id", "date", F.row_number().over(day).alias("version"), *values, "export_id",
        F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(day).alias("valid_to"))


def repaired_file_rows(rows: DataFrame, last: int | None = None) -> DataFrame:
    """Each export file as the edit page shows it, rows labelled from 0.

    Marker, header and empty lines are dropped, then any data line equal in
    all six cells to an earlier line of the same file (this also removes a
    second delivery of the file). Labels follow line_no order. Files are one
    person's history, so a window per export stays bounded. With ``last``, rows end at
    that label, and Spark keeps only so many per file before it sorts all.
    """
    firsts = (data_lines(rows).groupBy("export_id", *LOG_CELLS)
              .agg(F.min("line_no").alias("line_no")))
    order = Window.partitionBy("export_id").orderBy("line_no")
    numbered = firsts.withColumn("_n", F.row_number().over(order))
    if last is not None:
        numbered = numbered.where(F.col("_n") <= last + 1)
    return numbered.withColumn("row_label", F.col("_n") - 1).drop("_n")
