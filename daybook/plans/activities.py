"""Habit checklist and golf session jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import habits, shots
from daybook.plans.daily import merged
from daybook.plans.logsql import MERGED_LOG_CTES, long_date_sql, number_sql
from daybook.session import new_run_id, work_dir
from daybook.sources import publish, read_table


def _with_export(spark, data_dir, table: str, session_col: str | None = None) -> DataFrame:
    """Raw lines of ``table`` with person_id (and the export time) attached."""
    exports = read_table(spark, data_dir, "log_exports")
    keep = ["export_id", "person_id", F.col("exported_at").alias(session_col or "exported_at")]
    return read_table(spark, data_dir, table).join(exports.select(*keep), "export_id", "left")


def typed_habit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.type_habit_lines(_with_export(spark, data_dir, "habit_rows"))


def habit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.habit_log(typed_habit_lines(spark, data_dir))


def habit_log_ingest(spark: SparkSession, data_dir: str,
                     out_root: str | None = None) -> DataFrame:
    """One typed habit row per person and day; writes the habit table."""
    out_root = out_root or f"{work_dir(spark)}/tables"
    return spark.read.parquet(
        publish(habit_log(spark, data_dir), out_root, "habit_log", new_run_id()))


def habit_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habit lines whose stored day score disagrees with the habits done."""
    return habits.score_audit(_with_export(spark, data_dir, "habit_rows"))


def habit_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habit lines with a repeated date or a title date that disagrees."""
    return habits.date_audit(typed_habit_lines(spark, data_dir))


def habit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current run of done days per person and habit."""
    return habits.streaks(habit_log(spark, data_dir))


def habit_weekly_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of habit checks done per person and ISO week."""
    return habits.weekly_completion(habit_log(spark, data_dir))


def habit_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily rating on days each habit was done versus not done."""
    return habits.rating_effect(habit_log(spark, data_dir), merged(spark, data_dir))


def habit_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day persistence and start rates of each habit."""
    return habits.transition_rates(habit_log(spark, data_dir))


def habit_next_day_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does doing a habit today go with a better mood tomorrow? Mean next-day
    rating after done and after missed days, per person and habit."""
    return habits.next_day_rating_effect(habit_log(spark, data_dir), merged(spark, data_dir))


def shot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return shots.type_shots(_with_export(spark, data_dir, "shot_rows", "session_at"))


def shot_log_ingest(spark: SparkSession, data_dir: str,
                    out_root: str | None = None) -> DataFrame:
    """Typed golf shots; writes the shot table."""
    out_root = out_root or f"{work_dir(spark)}/tables"
    return spark.read.parquet(
        publish(shot_log(spark, data_dir), out_root, "shot_log", new_run_id()))


def shot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smash factor and spin axis recomputed for every shot."""
    return shots.derived_metrics(shot_log(spark, data_dir))


def shot_club_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and club: counts, carry statistics and sideways miss."""
    return shots.club_summary(shot_log(spark, data_dir))


def shot_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and in which direction each club's shots miss, as an ellipse."""
    return shots.dispersion(shot_log(spark, data_dir))


def club_gapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs by median carry per person, with gaps between them."""
    return shots.gapping(shot_log(spark, data_dir)).select(
        "person_id", "club", "shots", "median_carry", "position", "gap_to_next")


def shot_mishit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots well short of the person's usual carry with that club."""
    return shots.mishits(shot_log(spark, data_dir))


def shot_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per golf session: shots, clubs, longest carry and on-line share."""
    return shots.session_summary(shot_log(spark, data_dir)).select(
        "export_id", "person_id", "session_at", "shots", "clubs", "max_carry", "on_line_share")


def joint_day_table(spark: SparkSession, data_dir: str,
                    out_root: str | None = None) -> DataFrame:
    """Daily log, habits and golf in one row per person and day, to study them
    together; writes the table. Values of a source that lacks the day are null,
    but its golf sessions and shots count as 0."""
    out_root = out_root or f"{work_dir(spark)}/tables"
    log = merged(spark, data_dir).select("person_id", "date", "rating", "workout_bool",
                                         "hrs_outside", "weather")
    habit = habit_log(spark, data_dir).select(
        "person_id", "date", *habits.HABITS, F.col("done_count").alias("habits_done"))
    golf = (shots.session_summary(shot_log(spark, data_dir))
            .groupBy("person_id", F.to_date("session_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("shots").alias("shots"),
                 F.max("max_carry").alias("max_carry")))
    days = (log.join(habit, ["person_id", "date"], "full").join(golf, ["person_id", "date"], "full")
            .where("person_id IS NOT NULL AND date IS NOT NULL")
            .fillna(0, ["sessions", "shots"]))
    return spark.read.parquet(publish(days, out_root, "joint_days", new_run_id()))


# ---------------------------------------------------------------------------
# DuckDB restatements of the same results (tests).

def _yes_no(x: str) -> str:
    return (f"(CASE lower(trim({x})) WHEN 'yes' THEN TRUE WHEN 'no' THEN FALSE END)")


HABIT_CTES = f"""
habit_typed AS (
    SELECT h.export_id, h.line_no, e.person_id, e.exported_at,
        {long_date_sql('h.date')} AS date,
        {long_date_sql("regexp_replace(trim(h.name), '^@', '')")} AS title_date,
        {_yes_no('h.habit_1')} AS habit_1, {_yes_no('h.habit_2')} AS habit_2,
        {_yes_no('h.habit_3')} AS habit_3, {_yes_no('h.habit_4')} AS habit_4,
        CASE WHEN regexp_matches(trim(h.stats), '^(.*?)\\s*\\(([^()]*)\\)$')
             THEN trim(regexp_extract(trim(h.stats), '^(.*?)\\s*\\(([^()]*)\\)$', 1)) END AS stats_label,
        CASE WHEN regexp_matches(trim(h.stats), '^(.*?)\\s*\\(([^()]*)\\)$')
             THEN trim(regexp_extract(trim(h.stats), '^(.*?)\\s*\\(([^()]*)\\)$', 2)) END AS stats_url
    FROM habit_rows h LEFT JOIN log_exports e USING (export_id)
),
habit_log AS (
    SELECT person_id, date, title_date, habit_1, habit_2, habit_3, habit_4,
        CAST(coalesce(habit_1::INT, 0) + coalesce(habit_2::INT, 0) + coalesce(habit_3::INT, 0)
             + coalesce(habit_4::INT, 0) AS INTEGER) AS done_count,
        stats_label, stats_url, export_id, line_no
    FROM (SELECT *, row_number() OVER (PARTITION BY person_id, date
            ORDER BY exported_at DESC, export_id DESC, line_no ASC) AS rn
          FROM habit_typed WHERE date IS NOT NULL)
    WHERE rn = 1
),
habit_long AS (
    SELECT person_id, date, 'habit_1' AS habit, habit_1 AS done FROM habit_log UNION ALL
    SELECT person_id, date, 'habit_2', habit_2 FROM habit_log UNION ALL
    SELECT person_id, date, 'habit_3', habit_3 FROM habit_log UNION ALL
    SELECT person_id, date, 'habit_4', habit_4 FROM habit_log
)"""

HABIT_LOG_INGEST_SQL = f"WITH {HABIT_CTES}\nSELECT * FROM habit_log"

HABIT_SCORE_AUDIT_SQL = f"""
SELECT export_id, line_no, person_id, stored_score, yes / 4.0 AS computed_score FROM (
    SELECT h.export_id, h.line_no, e.person_id, {number_sql('h.day_score')} AS stored_score,
        ((lower(trim(h.habit_1)) = 'yes')::INT IS NOT DISTINCT FROM 1)::INT
        + ((lower(trim(h.habit_2)) = 'yes')::INT IS NOT DISTINCT FROM 1)::INT
        + ((lower(trim(h.habit_3)) = 'yes')::INT IS NOT DISTINCT FROM 1)::INT
        + ((lower(trim(h.habit_4)) = 'yes')::INT IS NOT DISTINCT FROM 1)::INT AS yes
    FROM habit_rows h LEFT JOIN log_exports e USING (export_id))
WHERE stored_score IS NULL OR stored_score <> yes / 4.0"""

HABIT_DATE_AUDIT_SQL = f"""WITH {HABIT_CTES}
SELECT * FROM (
    SELECT export_id, line_no, person_id, date, title_date,
        date IS NOT NULL AND count(*) OVER (PARTITION BY export_id, date) > 1 AS repeated_date,
        title_date IS DISTINCT FROM date AS title_mismatch
    FROM habit_typed)
WHERE repeated_date OR title_mismatch"""

HABIT_WEEKLY_COMPLETION_SQL = f"""WITH {HABIT_CTES}
SELECT person_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
    CAST(sum(coalesce(habit_1::INT, 0) + coalesce(habit_2::INT, 0) + coalesce(habit_3::INT, 0)
             + coalesce(habit_4::INT, 0)) AS BIGINT) AS done,
    CAST(sum((habit_1 IS NOT NULL)::INT + (habit_2 IS NOT NULL)::INT + (habit_3 IS NOT NULL)::INT
             + (habit_4 IS NOT NULL)::INT) AS BIGINT) AS checks,
    CAST(sum(coalesce(habit_1::INT, 0) + coalesce(habit_2::INT, 0) + coalesce(habit_3::INT, 0)
             + coalesce(habit_4::INT, 0)) AS DOUBLE)
        / nullif(sum((habit_1 IS NOT NULL)::INT + (habit_2 IS NOT NULL)::INT
                     + (habit_3 IS NOT NULL)::INT + (habit_4 IS NOT NULL)::INT), 0) AS completion
FROM habit_log GROUP BY ALL"""

HABIT_RATING_EFFECT_SQL = f"""WITH {MERGED_LOG_CTES}, {HABIT_CTES}
SELECT person_id, habit,
    avg(rating) FILTER (WHERE done) AS mean_done,
    avg(rating) FILTER (WHERE NOT done) AS mean_not_done,
    count(rating) FILTER (WHERE done) AS n_done,
    count(rating) FILTER (WHERE NOT done) AS n_not_done,
    avg(rating) FILTER (WHERE done) - avg(rating) FILTER (WHERE NOT done) AS difference
FROM habit_long JOIN merged USING (person_id, date) GROUP BY person_id, habit"""

HABIT_TRANSITION_RATES_SQL = f"""WITH {HABIT_CTES},
p AS (
    SELECT a.person_id, a.habit, a.done AS d0, b.done AS d1
    FROM habit_long a JOIN habit_long b
      ON a.person_id = b.person_id AND a.habit = b.habit AND b.date = a.date + 1
    WHERE a.done IS NOT NULL AND b.done IS NOT NULL
)
SELECT person_id, habit, count(*) FILTER (WHERE d0) AS from_done,
    count(*) FILTER (WHERE d0 AND d1) AS stay_done,
    count(*) FILTER (WHERE NOT d0) AS from_missed,
    count(*) FILTER (WHERE NOT d0 AND d1) AS start_done,
    CAST(count(*) FILTER (WHERE d0 AND d1) AS DOUBLE) / nullif(count(*) FILTER (WHERE d0), 0) AS p_stay,
    CAST(count(*) FILTER (WHERE NOT d0 AND d1) AS DOUBLE)
        / nullif(count(*) FILTER (WHERE NOT d0), 0) AS p_start
FROM p GROUP BY person_id, habit"""

HABIT_STREAKS_SQL = f"""WITH {HABIT_CTES},
runs AS (
    SELECT person_id, habit, count(*) AS run, max(date) AS run_end FROM (
        SELECT *, date - CAST(row_number() OVER (PARTITION BY person_id, habit ORDER BY date)
                             AS INTEGER) AS grp
        FROM habit_long WHERE done)
    GROUP BY person_id, habit, grp
),
best AS (
    SELECT person_id, habit, max(run) AS run, arg_max(run_end, (run, run_end)) AS run_end
    FROM runs GROUP BY person_id, habit
),
people AS (
    SELECT person_id, max(date) AS last_date FROM habit_log GROUP BY person_id
),
grid AS (
    SELECT person_id, last_date, unnest(['habit_1', 'habit_2', 'habit_3', 'habit_4']) AS habit
    FROM people
)
SELECT g.person_id, g.habit, CAST(coalesce(b.run, 0) AS INTEGER) AS longest_run,
    b.run_end AS longest_end, CAST(coalesce(c.run, 0) AS INTEGER) AS current_run
FROM grid g LEFT JOIN best b USING (person_id, habit)
LEFT JOIN runs c ON c.person_id = g.person_id AND c.habit = g.habit AND c.run_end = g.last_date"""

SHOT_CTES = f"""
shot_log AS (
    SELECT s.export_id, s.line_no, e.person_id, e.exported_at AS session_at,
        upper(trim(s.Club)) AS club,
        {number_sql('s.Carry')} AS carry, {number_sql('s.TotalDistance')} AS total_distance,
        {number_sql('s.BallSpeed')} AS ball_speed, {number_sql('s.BackSpin')} AS back_spin,
        {number_sql('s.SideSpin')} AS side_spin, {number_sql('s.HLA')} AS hla,
        {number_sql('s.VLA')} AS vla, {number_sql('s.Decent')} AS descent,
        {number_sql('s.PeakHeight')} AS peak_height, {number_sql('s.Offline')} AS offline,
        {number_sql('s.rawSpinAxis')} AS raw_spin_axis,
        CASE WHEN regexp_matches(s.DistanceToPin, '^\\s*(\\S+)\\s*yds\\s*$')
             THEN {number_sql("regexp_extract(s.DistanceToPin, '^\\s*(\\S+)\\s*yds\\s*$', 1)")}
        END AS distance_to_pin,
        CASE WHEN {number_sql('s.ClubSpeed')} <> 0 THEN {number_sql('s.ClubSpeed')} END AS club_speed,
        CASE WHEN {number_sql('s.ClubSpeed')} <> 0 THEN {number_sql('s.Path')} END AS path,
        CASE WHEN {number_sql('s.ClubSpeed')} <> 0 THEN {number_sql('s.SmashFactor')} END
            AS smash_factor
    FROM shot_rows s LEFT JOIN log_exports e USING (export_id)
),
club_medians AS (
    SELECT person_id, club, count(*) AS shots, median(carry) AS median_carry
    FROM shot_log WHERE club IS NOT NULL AND carry IS NOT NULL GROUP BY person_id, club
)"""

SHOT_LOG_INGEST_SQL = f"WITH {SHOT_CTES}\nSELECT * FROM shot_log"

SHOT_METRICS_SQL = f"""WITH {SHOT_CTES}
SELECT export_id, line_no, club, ball_speed / nullif(club_speed, 0) AS smash_factor,
    CASE WHEN abs(side_spin / nullif(back_spin, 0)) <= 1
         THEN degrees(asin(side_spin / nullif(back_spin, 0))) END AS spin_axis_deg,
    CASE WHEN abs(side_spin / nullif(back_spin, 0)) <= 1
         THEN degrees(asin(side_spin / nullif(back_spin, 0))) END - raw_spin_axis AS axis_gap
FROM shot_log"""

SHOT_CLUB_SUMMARY_SQL = f"""WITH {SHOT_CTES}
SELECT person_id, club, count(*) AS shots, avg(carry) AS mean_carry,
    stddev_samp(carry) AS sd_carry, avg(offline) AS mean_offline,
    avg(abs(offline)) AS mean_abs_offline,
    count(club_speed) / count(*) AS measured_share
FROM shot_log GROUP BY person_id, club"""

CLUB_GAPPING_SQL = f"""WITH {SHOT_CTES}
SELECT person_id, club, shots, median_carry,
    CAST(row_number() OVER w AS INTEGER) AS position,
    median_carry - lead(median_carry) OVER w AS gap_to_next
FROM club_medians WINDOW w AS (PARTITION BY person_id ORDER BY median_carry DESC, club ASC)"""

SHOT_MISHIT_FLAGS_SQL = f"""WITH {SHOT_CTES}
SELECT s.export_id, s.line_no, s.person_id, s.club, s.carry, m.median_carry AS usual_carry,
    s.carry / m.median_carry AS ratio
FROM shot_log s JOIN club_medians m USING (person_id, club)
WHERE s.carry < 0.75 * m.median_carry"""

SHOT_SESSION_SUMMARY_SQL = f"""WITH {SHOT_CTES}
SELECT export_id, person_id, session_at, count(*) AS shots, count(DISTINCT club) AS clubs,
    max(carry) AS max_carry,
    CAST(count(*) FILTER (WHERE abs(offline) <= 10) AS DOUBLE) / nullif(count(offline), 0)
        AS on_line_share
FROM shot_log GROUP BY export_id, person_id, session_at"""

HABIT_NEXT_DAY_RATING_SQL = f"""WITH {MERGED_LOG_CTES}, {HABIT_CTES}
SELECT h.person_id, h.habit,
    avg(m.rating) FILTER (WHERE h.done) AS next_mean_done,
    avg(m.rating) FILTER (WHERE NOT h.done) AS next_mean_missed,
    count(*) FILTER (WHERE h.done) AS n_done,
    count(*) FILTER (WHERE NOT h.done) AS n_missed,
    avg(m.rating) FILTER (WHERE h.done) - avg(m.rating) FILTER (WHERE NOT h.done) AS difference
FROM habit_long h JOIN merged m ON m.person_id = h.person_id AND m.date = h.date + 1
WHERE h.done IS NOT NULL AND m.rating IS NOT NULL
GROUP BY h.person_id, h.habit"""
