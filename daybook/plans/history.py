"""History, data-quality and profile jobs over the daily log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import normalise_title
from daybook.operators import dailylog, history, identity, levels, quality
from daybook.plans.activities import habit_log, shot_log
from daybook.plans.daily import merged
from daybook.plans.logsql import (
    LINE_KIND_SQL,
    MERGED_LOG_CTES,
    date_sql,
    long_date_sql,
    number_sql,
    title_sql,
    weather_sql,
)
from daybook.session import work_dir
from daybook.sources import read_table


def rating_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each person's mood moved up or down for longer."""
    return levels.rating_levels(merged(spark, data_dir, values=["rating"]))



def _typed_lines(spark, data_dir) -> DataFrame:
    """Typed data lines with the export time kept."""
    rows = read_table(spark, data_dir, "log_rows")
    exports = read_table(spark, data_dir, "log_exports")
    return dailylog.type_lines(dailylog.attach_person(dailylog.data_lines(rows), exports))


def logging_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current runs of consecutive logged days per person."""
    return history.logging_streaks(merged(spark, data_dir))


def missing_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap of unlogged days inside each person's history."""
    return history.missing_days(merged(spark, data_dir))


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that an earlier export covering their date did not hold yet."""
    return history.late_entries(_typed_lines(spark, data_dir),
                                read_table(spark, data_dir, "log_exports"))


def export_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-days whose values differ between exports, with the final one."""
    return history.export_conflicts(_typed_lines(spark, data_dir))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily log file: line kinds, conflicts and typing failures."""
    return quality.export_quality(read_table(spark, data_dir, "log_rows"),
                                  read_table(spark, data_dir, "log_exports"))


def label_normalize_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weather and title spellings with their normalised labels."""
    rows = read_table(spark, data_dir, "log_rows")
    return quality.label_map(dailylog.data_lines(rows))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly logging retention by sign-up month."""
    return history.cohort_activity(merged(spark, data_dir),
                                   read_table(spark, data_dir, "people")).select(
        "cohort_month", "week_index", "active", "cohort_size", "retention")


def rating_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose rating departs sharply from the previous four weeks."""
    return history.rating_anomalies(merged(spark, data_dir))


def rating_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the linear rating trend in points per week."""
    return history.trend_fit(merged(spark, data_dir))


def rating_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and day, the exponentially smoothed rating (alpha 0.3)."""
    return history.smoothed_rating(merged(spark, data_dir), alpha=0.3)


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """People grouped by shared device titles (connected components).

    Titles are normalised as in the merged log; missing or empty titles link
    nobody."""
    work_dir(spark)
    lines = dailylog.attach_person(
        dailylog.data_lines(read_table(spark, data_dir, "log_rows")),
        read_table(spark, data_dir, "log_exports"))
    from_logs = lines.select("person_id", normalise_title("Title").alias("title"))
    from_people = read_table(spark, data_dir, "people").select(
        "person_id", normalise_title("device_title").alias("title"))
    edges = (from_logs.unionByName(from_people)
             .where(F.col("title").isNotNull() & (F.col("title") != "")
                    & F.col("person_id").isNotNull()))
    return identity.components(edges)


def person_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per person: sources, logging span, habits and golf."""
    people = read_table(spark, data_dir, "people").select("person_id")
    exports = (read_table(spark, data_dir, "log_exports").groupBy("person_id")
               .agg(F.count_if(F.col("kind") == "daily_log").alias("daily_exports"),
                    F.count_if(F.col("kind") == "habit_log").alias("habit_exports"),
                    F.count_if(F.col("kind") == "shot_log").alias("shot_sessions")))
    days = (merged(spark, data_dir).groupBy("person_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("logged_days")))
    habits = habit_log(spark, data_dir).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("habit_days"))
    shots = shot_log(spark, data_dir).groupBy("person_id").agg(F.count(F.lit(1)).alias("shots"))
    zero = F.lit(0).cast("long")
    out = (people.join(exports, "person_id", "left").join(days, "person_id", "left")
           .join(habits, "person_id", "left").join(shots, "person_id", "left"))
    return out.select(
        "person_id", *[F.coalesce(c, zero).alias(c) for c in
                       ("daily_exports", "habit_exports", "shot_sessions")],
        "first_date", "last_date",
        *[F.coalesce(c, zero).alias(c) for c in ("logged_days", "habit_days", "shots")])


# ---------------------------------------------------------------------------
# DuckDB restatements of the same results (tests).

_RUNS = """
runs AS (
    SELECT person_id, count(*) AS run, max(date) AS run_end FROM (
        SELECT person_id, date,
            date - CAST(row_number() OVER (PARTITION BY person_id ORDER BY date) AS INTEGER) AS grp
        FROM merged)
    GROUP BY person_id, grp
)"""

LOGGING_STREAKS_SQL = f"""WITH {MERGED_LOG_CTES}, {_RUNS}
SELECT person_id, CAST(sum(run) AS BIGINT) AS logged_days, CAST(max(run) AS INTEGER) AS longest_run,
    arg_max(run_end, (run, run_end)) AS longest_end,
    CAST(arg_max(run, run_end) AS INTEGER) AS current_run
FROM runs GROUP BY person_id"""

MISSING_DAYS_REPORT_SQL = f"""WITH {MERGED_LOG_CTES}
SELECT person_id, date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date - 1 AS INTEGER) AS gap_days
FROM (SELECT person_id, date, lead(date) OVER (PARTITION BY person_id ORDER BY date) AS nxt
      FROM merged)
WHERE nxt - date > 1"""

LATE_ENTRIES_SQL = f"""WITH {MERGED_LOG_CTES},
fs AS (
    SELECT person_id, date, min(exported_at) AS first_seen FROM typed
    WHERE date IS NOT NULL GROUP BY person_id, date
)
SELECT fs.person_id, fs.date, fs.first_seen, count(*) AS missed_exports,
    CAST(CAST(timezone('UTC', fs.first_seen) AS DATE) - fs.date AS INTEGER) AS lag_days
FROM fs JOIN log_exports e ON e.person_id = fs.person_id AND e.kind = 'daily_log'
    AND e.exported_at < fs.first_seen AND CAST(timezone('UTC', e.exported_at) AS DATE) >= fs.date
GROUP BY fs.person_id, fs.date, fs.first_seen"""

EXPORT_CONFLICTS_SQL = f"""WITH {MERGED_LOG_CTES}
SELECT t.person_id, t.date, count(DISTINCT t.export_id) AS n_exports,
    count(DISTINCT (t.rating, t.workout_bool, t.hrs_outside, t.weather)) AS n_versions,
    min(t.rating) AS min_rating, max(t.rating) AS max_rating,
    any_value(m.rating) AS final_rating
FROM typed t LEFT JOIN merged m USING (person_id, date)
WHERE t.date IS NOT NULL
GROUP BY t.person_id, t.date
HAVING count(DISTINCT (t.rating, t.workout_bool, t.hrs_outside, t.weather)) >= 2"""

EXPORT_QUALITY_REPORT_SQL = f"""
WITH k AS (SELECT r.*, {LINE_KIND_SQL} AS line_kind, {date_sql('r.date')} AS d FROM log_rows r),
s AS (
    SELECT export_id, count(*) AS lines,
        count(*) FILTER (WHERE line_kind = 'data') AS data_lines,
        count(*) FILTER (WHERE line_kind = 'marker') AS marker_lines,
        count(*) FILTER (WHERE line_kind = 'header') AS header_lines,
        count(*) FILTER (WHERE line_kind = 'empty') AS empty_lines,
        count(*) FILTER (WHERE line_kind = 'data' AND d IS NULL) AS bad_dates,
        count(*) FILTER (WHERE line_kind = 'data' AND (
            (coalesce(trim(rating), '') <> '' AND {number_sql('rating')} IS NULL)
            OR (coalesce(trim(workout_bool), '') <> '' AND {number_sql('workout_bool')} IS NULL)
            OR (coalesce(trim(hrs_outside), '') <> '' AND {number_sql('hrs_outside')} IS NULL)))
            AS bad_numbers,
        count(DISTINCT d) FILTER (WHERE line_kind = 'data') AS distinct_dates,
        count(DISTINCT line_no) AS distinct_lines
    FROM k GROUP BY export_id
)
SELECT e.export_id, e.person_id, coalesce(lines, 0) AS lines, coalesce(data_lines, 0) AS data_lines,
    coalesce(marker_lines, 0) AS marker_lines, coalesce(header_lines, 0) AS header_lines,
    coalesce(empty_lines, 0) AS empty_lines, coalesce(marker_lines, 0) > 0 AS has_conflict,
    coalesce(bad_dates, 0) AS bad_dates, coalesce(bad_numbers, 0) AS bad_numbers,
    coalesce(distinct_dates, 0) AS distinct_dates,
    coalesce(lines > distinct_lines, FALSE) AS delivered_twice
FROM log_exports e LEFT JOIN s USING (export_id) WHERE e.kind = 'daily_log'"""

LABEL_NORMALIZE_MAP_SQL = f"""
WITH k AS (SELECT r.*, {LINE_KIND_SQL} AS line_kind FROM log_rows r)
SELECT 'weather' AS column_name, weather AS raw, {weather_sql('weather')} AS normalised,
    count(*) AS lines FROM k WHERE line_kind = 'data' AND weather IS NOT NULL GROUP BY weather
UNION ALL
SELECT 'title', Title, {title_sql('Title')}, count(*) FROM k
WHERE line_kind = 'data' AND Title IS NOT NULL GROUP BY Title"""

SIGNUP_COHORT_ACTIVITY_SQL = f"""WITH {MERGED_LOG_CTES},
c AS (SELECT person_id, signed_up, CAST(date_trunc('month', signed_up) AS DATE) AS cohort_month
      FROM people),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
a AS (
    SELECT c.cohort_month, CAST(floor((m.date - c.signed_up) / 7) AS INTEGER) AS week_index,
        count(DISTINCT m.person_id) AS active
    FROM merged m JOIN c USING (person_id)
    WHERE m.date >= c.signed_up AND floor((m.date - c.signed_up) / 7) BETWEEN 0 AND 52
    GROUP BY ALL
)
SELECT a.cohort_month, a.week_index, a.active, sz.cohort_size,
    a.active / sz.cohort_size AS retention
FROM a JOIN sz USING (cohort_month)"""

RATING_ANOMALIES_SQL = f"""WITH {MERGED_LOG_CTES},
b AS (
    SELECT person_id, date, rating,
        count(rating) OVER w AS n, avg(rating) OVER w AS baseline_mean,
        stddev_samp(rating) OVER w AS baseline_sd
    FROM merged WHERE rating IS NOT NULL
    WINDOW w AS (PARTITION BY person_id ORDER BY date
                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT person_id, date, rating, baseline_mean, baseline_sd,
    (rating - baseline_mean) / baseline_sd AS z
FROM b WHERE n >= 7 AND baseline_sd > 0 AND abs((rating - baseline_mean) / baseline_sd) > 2"""

RATING_TREND_FIT_SQL = f"""WITH {MERGED_LOG_CTES},
r AS (SELECT person_id, CAST(date - min(date) OVER (PARTITION BY person_id) AS DOUBLE) AS x,
             rating AS y FROM merged WHERE rating IS NOT NULL)
SELECT person_id, count(*) AS n_days,
    CASE WHEN var_samp(x) > 0 THEN 7 * regr_slope(y, x) END AS slope_per_week,
    CASE WHEN var_samp(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM r GROUP BY person_id"""


PERSON_ACTIVITY_SUMMARY_SQL = f"""WITH {MERGED_LOG_CTES},
ex AS (SELECT person_id, count(*) FILTER (WHERE kind = 'daily_log') AS daily_exports,
              count(*) FILTER (WHERE kind = 'habit_log') AS habit_exports,
              count(*) FILTER (WHERE kind = 'shot_log') AS shot_sessions
       FROM log_exports GROUP BY person_id),
d AS (SELECT person_id, min(date) AS first_date, max(date) AS last_date, count(*) AS logged_days
      FROM merged GROUP BY person_id),
hb AS (SELECT e.person_id, count(DISTINCT {long_date_sql('h.date')}) AS habit_days
       FROM habit_rows h JOIN log_exports e USING (export_id)
       WHERE {long_date_sql('h.date')} IS NOT NULL GROUP BY e.person_id),
sh AS (SELECT e.person_id, count(*) AS shots FROM shot_rows s JOIN log_exports e USING (export_id)
       GROUP BY e.person_id)
SELECT p.person_id, coalesce(daily_exports, 0) AS daily_exports,
    coalesce(habit_exports, 0) AS habit_exports, coalesce(shot_sessions, 0) AS shot_sessions,
    first_date, last_date, coalesce(logged_days, 0) AS logged_days,
    coalesce(habit_days, 0) AS habit_days, coalesce(shots, 0) AS shots
FROM people p LEFT JOIN ex USING (person_id) LEFT JOIN d USING (person_id)
LEFT JOIN hb USING (person_id) LEFT JOIN sh USING (person_id)"""
