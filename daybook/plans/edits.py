"""Edit-session jobs: counter, replay, unmatched edits, applied log, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import edits
from daybook.plans.daily import merged
from daybook.plans.logsql import MERGED_LOG_CTES
from daybook.session import new_run_id, work_dir
from daybook.sources import publish, read_table


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_edits")


def edit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, edits made since the last reset."""
    return edits.edit_counts(_edits(spark, data_dir))


def edit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning edit per person, date and column after resets."""
    return edits.replay(_edits(spark, data_dir))


def unmatched_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live edits that change nothing, with the reason."""
    days = merged(spark, data_dir).select("person_id", "date")
    return edits.unmatched(_edits(spark, data_dir), days)


def edit_session_apply(spark: SparkSession, data_dir: str,
                       out_root: str | None = None) -> DataFrame:
    """Apply every person's edits to the merged log and write the edited log
    as a new table; the merged base table is left as it is."""
    out_root = out_root or f"{work_dir(spark)}/tables"
    base = merged(spark, data_dir).select("person_id", "date", "rating", "workout_bool",
                                          "hrs_outside", "weather")
    applied = edits.apply_edits(base, _edits(spark, data_dir))
    return spark.read.parquet(publish(applied, out_root, "edited_log", new_run_id()))


def edit_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after values for every edited person-day."""
    return edits.audit_trail(merged(spark, data_dir), _edits(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB restatements of the same results (tests).

_LIVE_CTES = """
resets AS (
    SELECT entity, max(seq) FILTER (WHERE op = 'reset') AS last_reset_seq
    FROM log_edits GROUP BY entity
),
live AS (
    SELECT e.* FROM log_edits e JOIN resets r USING (entity)
    WHERE e.op = 'set' AND (r.last_reset_seq IS NULL OR e.seq > r.last_reset_seq)
),
replay AS (
    SELECT entity, date, column_name, new_value, seq, overridden FROM (
        SELECT entity, date, lower(trim(column_name)) AS column_name, new_value, seq,
            count(*) OVER (PARTITION BY entity, date, lower(trim(column_name))) - 1 AS overridden,
            row_number() OVER (PARTITION BY entity, date, lower(trim(column_name))
                               ORDER BY seq DESC) AS rn
        FROM live
        WHERE date IS NOT NULL
          AND lower(trim(column_name)) IN ('rating', 'hrs_outside', 'workout_bool'))
    WHERE rn = 1
)"""

EDIT_COUNT_SQL = f"""WITH {_LIVE_CTES}
SELECT r.entity, r.last_reset_seq,
    count(*) FILTER (WHERE e.op = 'set' AND (r.last_reset_seq IS NULL OR e.seq > r.last_reset_seq))
        AS edits_since_reset
FROM log_edits e JOIN resets r USING (entity) GROUP BY r.entity, r.last_reset_seq"""

EDIT_REPLAY_SQL = f"WITH {_LIVE_CTES}\nSELECT * FROM replay"

UNMATCHED_EDITS_SQL = f"""WITH {MERGED_LOG_CTES}, {_LIVE_CTES}
SELECT entity, seq, reason FROM (
    SELECT l.entity, l.seq,
        CASE WHEN l.date IS NULL THEN 'null_date'
             WHEN m.person_id IS NULL THEN 'no_row'
             WHEN l.column_name IS NULL
               OR lower(trim(l.column_name)) NOT IN ('rating', 'hrs_outside', 'workout_bool')
             THEN 'bad_column' END AS reason
    FROM live l LEFT JOIN merged m ON m.person_id = l.entity AND m.date = l.date)
WHERE reason IS NOT NULL"""

EDIT_SESSION_APPLY_SQL = f"""WITH {MERGED_LOG_CTES}, {_LIVE_CTES}
SELECT m.person_id, m.date,
    CASE WHEN r.entity IS NOT NULL THEN r.new_value ELSE m.rating END AS rating,
    CASE WHEN w.entity IS NOT NULL THEN w.new_value ELSE m.workout_bool END AS workout_bool,
    CASE WHEN h.entity IS NOT NULL THEN h.new_value ELSE m.hrs_outside END AS hrs_outside,
    m.weather,
    (r.entity IS NOT NULL OR w.entity IS NOT NULL OR h.entity IS NOT NULL) AS edited
FROM merged m
LEFT JOIN replay r ON r.entity = m.person_id AND r.date = m.date AND r.column_name = 'rating'
LEFT JOIN replay w ON w.entity = m.person_id AND w.date = m.date AND w.column_name = 'workout_bool'
LEFT JOIN replay h ON h.entity = m.person_id AND h.date = m.date AND h.column_name = 'hrs_outside'"""

EDIT_AUDIT_TRAIL_SQL = f"""WITH {MERGED_LOG_CTES}, {_LIVE_CTES}
SELECT m.person_id, m.date, r.column_name,
    CASE r.column_name WHEN 'rating' THEN m.rating WHEN 'hrs_outside' THEN m.hrs_outside
        ELSE m.workout_bool END AS old_value,
    r.new_value, r.seq,
    (CASE r.column_name WHEN 'rating' THEN m.rating WHEN 'hrs_outside' THEN m.hrs_outside
        ELSE m.workout_bool END) IS DISTINCT FROM r.new_value AS changed
FROM replay r JOIN merged m ON m.person_id = r.entity AND m.date = r.date"""
