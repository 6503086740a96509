"""Edit sessions: a per-person, append-only log of value edits and resets.

The edit page changes one value of one day at a time; a reset discards all
edits made so far. Here the edits are a table (entity, seq, op, date,
column_name, new_value) and every operator is a grouped aggregation, so a
person with very many edits is combined partially on each task before the
shuffle instead of being gathered into one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the daily log an edit may change.
EDITABLE = ("rating", "hrs_outside", "workout_bool")


def normalised_column() -> F.Column:
    return F.lower(F.trim(F.col("column_name")))


def last_resets(edits: DataFrame) -> DataFrame:
    """Per entity, the greatest seq of a reset (NULL when it never reset)."""
    return edits.groupBy("entity").agg(
        F.max(F.when(F.col("op") == "reset", F.col("seq"))).alias("last_reset_seq"))


def live_sets(edits: DataFrame) -> DataFrame:
    """'set' edits made after the entity's last reset (all, if none)."""
    resets = last_resets(edits).where(F.col("last_reset_seq").isNotNull())
    sets = edits.where(F.col("op") == "set")
    return (sets.join(resets, "entity", "left")
            .where(F.col("last_reset_seq").isNull()
                   | (F.col("seq") > F.col("last_reset_seq")))
            .drop("last_reset_seq"))


def edit_counts(edits: DataFrame) -> DataFrame:
    """Per entity: last reset seq and the number of sets after it."""
    resets = last_resets(edits)
    return (edits.join(resets, "entity")
            .groupBy("entity", "last_reset_seq")
            .agg(F.count_if((F.col("op") == "set") & (
                F.col("last_reset_seq").isNull()
                | (F.col("seq") > F.col("last_reset_seq")))).alias("edits_since_reset"))
            .select("entity", "last_reset_seq", "edits_since_reset"))


def replay(edits: DataFrame) -> DataFrame:
    """The effective edit per entity, date and editable column: last write
    wins, an edit to NULL included; ``overridden`` counts the losers."""
    qualifying = (live_sets(edits).where(F.col("date").isNotNull())
                  .withColumn("column_name", normalised_column())
                  .where(F.col("column_name").isin(*EDITABLE)))
    return (qualifying.groupBy("entity", "date", "column_name")
            .agg(F.max_by(F.struct("new_value", "seq"), F.col("seq")).alias("_w"),
                 (F.count(F.lit(1)) - 1).alias("overridden"))
            .select("entity", "date", "column_name", F.col("_w.new_value").alias("new_value"),
                    F.col("_w.seq").alias("seq"), "overridden"))


def unmatched(edits: DataFrame, log_days: DataFrame) -> DataFrame:
    """Live edits that change nothing, with the first reason that applies:
    null_date, no_row (no such day in the log) or bad_column."""
    days = log_days.select(F.col("person_id").alias("entity"), "date",
                           F.lit(True).alias("_has_row"))
    sets = live_sets(edits).join(days, ["entity", "date"], "left")
    reason = (F.when(F.col("date").isNull(), F.lit("null_date"))
              .when(F.col("_has_row").isNull(), F.lit("no_row"))
              .when(~normalised_column().isin(*EDITABLE)
                    | F.col("column_name").isNull(), F.lit("bad_column")))
    return (sets.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("entity", "seq", "reason"))


def apply_edits(log: DataFrame, edits: DataFrame) -> DataFrame:
    """The log with each day's winning edits applied; never inserts rows.

    The replay is pivoted to one row per entity and day first, so the join
    with the log is one-to-one.
    """
    pivot = (replay(edits).groupBy("entity", "date")
             .agg(*[F.max(F.when(F.col("column_name") == c,
                                 F.struct(F.col("new_value").alias("v"))))
                    .alias(f"_e_{c}") for c in EDITABLE])
             .withColumnRenamed("entity", "person_id"))
    joined = log.join(pivot, ["person_id", "date"], "left")
    edited = F.lit(False)
    for c in EDITABLE:
        edited = edited | F.col(f"_e_{c}").isNotNull()
    return (joined.withColumns({
        c: F.when(F.col(f"_e_{c}").isNotNull(), F.col(f"_e_{c}.v")).otherwise(F.col(c))
        for c in EDITABLE})
        .withColumn("edited", edited)
        .drop(*[f"_e_{c}" for c in EDITABLE]))


def audit_trail(log: DataFrame, edits: DataFrame) -> DataFrame:
    """Before and after values for every replayed edit whose day exists."""
    old = None
    for c in EDITABLE:
        cond = F.col("column_name") == c
        old = F.when(cond, F.col(c)) if old is None else old.when(cond, F.col(c))
    r = replay(edits).withColumnRenamed("entity", "person_id")
    return (r.join(log.select("person_id", "date", *EDITABLE), ["person_id", "date"])
            .select("person_id", "date", "column_name", old.alias("old_value"),
                    "new_value", "seq",
                    (~old.eqNullSafe(F.col("new_value"))).alias("changed")))
