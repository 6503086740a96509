"""Worksheet and page-response jobs, and the jobs that combine sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import pages, sheets, totals
from daybook.plans.daily import merged
from daybook.plans.logsql import (
    MERGED_LOG_CTES,
    date_sql,
    number_sql,
    weather_sql,
)
from daybook.session import new_run_id, work_dir
from daybook.sources import publish, read_table

SHEET_COLUMNS = ("grid_id", "person_id", "row_pos", "date", "day_of_week", "rating",
                 "workout_bool", "hrs_outside", "weather")


def sheet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the newest fetch of each worksheet (with fetched_at)."""
    return sheets.sheet_log(read_table(spark, data_dir, "sheet_grids"))


def sheet_grid_ingest(spark: SparkSession, data_dir: str,
                      out_root: str | None = None) -> DataFrame:
    """Worksheet grids -> typed daily log rows; writes the sheet log table."""
    out_root = out_root or f"{work_dir(spark)}/tables"
    typed = sheet_log(spark, data_dir).select(*SHEET_COLUMNS)
    return spark.read.parquet(publish(typed, out_root, "sheet_log", new_run_id()))


def worksheet_open(spark: SparkSession, data_dir: str, person_id: int | None = None,
                   workbook: str | None = None, worksheet: str | None = None) -> DataFrame:
    """The cells of a person's worksheet under their column names, as last
    fetched. Without names it opens the worksheet that was registered first."""
    grids = read_table(spark, data_dir, "sheet_grids")
    if person_id is workbook is worksheet is None:
        first = grids.agg(F.min_by(F.struct(*sheets.SHEET_KEY), "grid_id").alias("key")).first().key
        person_id, workbook, worksheet = first or (None, None, None)
    return sheets.open_worksheet(grids, person_id, workbook, worksheet)


def weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts per person and weekday label of the worksheets."""
    return totals.weekday_totals(sheet_log(spark, data_dir))


def weekday_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday workout totals ranked per person, largest first."""
    return totals.weekday_ranking(weekday_totals(spark, data_dir)).select(
        "person_id", "day_of_week", "workout_count", "rank")


def sheet_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches whose header columns changed since the previous fetch."""
    return sheets.header_drift(read_table(spark, data_dir, "sheet_grids"))


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page result of every saved response, one row per version."""
    return pages.flatten(read_table(spark, data_dir, "page_responses")).drop("fetched_at")


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_log(read_table(spark, data_dir, "page_responses"))


def page_response_ingest(spark: SparkSession, data_dir: str,
                         out_root: str | None = None) -> DataFrame:
    """Latest version of every page as a typed log; writes the page table."""
    out_root = out_root or f"{work_dir(spark)}/tables"
    return spark.read.parquet(
        publish(page_log(spark, data_dir), out_root, "page_log", new_run_id()))


def page_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: fetches, versions, edit times and rating change."""
    flat = pages.flatten(read_table(spark, data_dir, "page_responses"))
    return pages.edit_history(flat).select(
        "page_id", "person_id", "fetches", "versions", "first_edited", "last_edited",
        "first_rating", "last_rating", "rating_changed")


def _sheet_days(spark, data_dir):
    return sheets.first_row_per_day(sheet_log(spark, data_dir))


def sheet_csv_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worksheet values that disagree with the merged CSV log."""
    sheet = _sheet_days(spark, data_dir).select(
        "person_id", "date", *[F.col(c).alias(f"s_{c}") for c in
                               ("rating", "workout_bool", "hrs_outside")])
    csv = merged(spark, data_dir).select("person_id", "date", "rating", "workout_bool",
                                          "hrs_outside")
    both = sheet.join(csv, ["person_id", "date"])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"s_{c}").alias("sheet_value"),
                      F.col(c).alias("csv_value"))
             for c in ("rating", "workout_bool", "hrs_outside")]
    return (both.select("person_id", "date", F.inline(F.array(*cells)))
            .where(~F.col("sheet_value").eqNullSafe(F.col("csv_value"))))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: days covered by each source, their union and overlap."""
    csv = merged(spark, data_dir).select("person_id", "date", F.lit(1).alias("src"))
    sheet = (sheet_log(spark, data_dir).where(F.col("date").isNotNull())
             .select("person_id", "date", F.lit(2).alias("src")))
    page = (page_log(spark, data_dir).where(F.col("date").isNotNull())
            .select("person_id", "date", F.lit(4).alias("src")))
    return totals.source_days(csv.unionByName(sheet).unionByName(page))


def unified_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and day over CSV, worksheet and page rows; the most
    recently updated source wins, ties going to page, then sheet, then csv,
    then the smallest page id."""
    payload = ["rating", "workout_bool", "hrs_outside", "weather"]
    csv = (merged(spark, data_dir, keep_stamp=True)
           .select("person_id", "date", F.lit("csv").alias("source"),
                   F.col("exported_at").alias("stamp"),
                   F.lit(None).cast("string").alias("page_id"), *payload))
    sheet = (_sheet_days(spark, data_dir)
             .select("person_id", "date", F.lit("sheet").alias("source"),
                     F.col("fetched_at").alias("stamp"),
                     F.lit(None).cast("string").alias("page_id"), *payload))
    page = (page_log(spark, data_dir).where(F.col("date").isNotNull())
            .select("person_id", "date", F.lit("page").alias("source"),
                    F.try_to_timestamp("last_edited_time").alias("stamp"), "page_id", *payload))
    allrows = csv.unionByName(sheet).unionByName(page)
    rank = (F.when(F.col("source") == "page", 3)
            .when(F.col("source") == "sheet", 2).otherwise(1))
    # Smallest key wins: latest stamp, then page > sheet > csv, then the
    # smallest page id.
    newest_first = F.coalesce(-F.unix_micros("stamp"), F.lit(2**63 - 1))
    best = F.min_by(F.struct("source", *payload),
                    F.struct(newest_first, -rank, F.col("page_id")))
    # One bit per source: OR-ing them counts distinct sources without a
    # separate distinct aggregation (and its extra shuffle).
    source_bit = (F.when(F.col("source") == "page", 4)
                  .when(F.col("source") == "sheet", 2).otherwise(1))
    return (allrows.groupBy("person_id", "date")
            .agg(best.alias("_b"), F.bit_count(F.bit_or(source_bit)).cast("int").alias("n_sources"))
            .select("person_id", "date", "_b.source", *[F.col(f"_b.{c}") for c in payload],
                    "n_sources"))


def multi_source_log_merge(spark: SparkSession, data_dir: str,
                           out_root: str | None = None) -> DataFrame:
    """Write and return the unified daily log over all three sources."""
    out_root = out_root or f"{work_dir(spark)}/tables"
    return spark.read.parquet(
        publish(unified_log(spark, data_dir), out_root, "unified_log", new_run_id()))


# ---------------------------------------------------------------------------
# DuckDB restatements of the same results (tests).

def _weekday_case(x: str) -> str:
    days = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
    whens = " ".join(f"WHEN lower(trim({x})) IN ('{d.lower()}', '{d[:3].lower()}') THEN '{d}'"
                     for d in days)
    return f"(CASE {whens} END)"


SHEET_LOG_CTES = f"""
grids_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY person_id, workbook, worksheet
                                 ORDER BY fetched_at DESC, grid_id DESC) AS rn
    FROM sheet_grids
),
grids AS (
    SELECT grid_id, person_id, fetched_at,
        list_transform("values"[1], lambda x: lower(trim(x))) AS hdr, "values"
    FROM grids_ranked WHERE rn = 1
),
grid_rows AS (
    SELECT grid_id, person_id, fetched_at, hdr,
        generate_subscripts("values", 1) AS i, unnest("values") AS cells
    FROM grids
),
sheet_cells AS (
    SELECT grid_id, person_id, fetched_at, CAST(i - 1 AS INTEGER) AS row_pos,
        cells[list_position(hdr, 'date')] AS raw_date,
        cells[list_position(hdr, 'rating')] AS raw_rating,
        cells[list_position(hdr, 'workout_bool')] AS raw_workout,
        cells[list_position(hdr, 'hrs_outside')] AS raw_hours,
        cells[list_position(hdr, 'day_of_week')] AS raw_dow,
        cells[list_position(hdr, 'weather')] AS raw_weather
    FROM grid_rows WHERE i > 1
),
sheet AS (
    SELECT grid_id, person_id, row_pos, {date_sql('raw_date')} AS date,
        coalesce({_weekday_case('raw_dow')}, dayname({date_sql('raw_date')})) AS day_of_week,
        {number_sql('raw_rating')} AS rating,
        coalesce({number_sql('raw_workout')}, 0.0) AS workout_bool,
        coalesce({number_sql('raw_hours')}, 0.0) AS hrs_outside,
        {weather_sql('raw_weather')} AS weather, fetched_at
    FROM sheet_cells
)"""

SHEET_GRID_INGEST_SQL = f"""WITH {SHEET_LOG_CTES}
SELECT grid_id, person_id, row_pos, date, day_of_week, rating, workout_bool, hrs_outside,
    weather FROM sheet"""

WEEKDAY_TOTALS_SQL = f"""WITH {SHEET_LOG_CTES}
SELECT person_id, day_of_week, sum(workout_bool) AS workout_count FROM sheet GROUP BY ALL"""

WEEKDAY_RANKING_SQL = f"""WITH {SHEET_LOG_CTES},
t AS (SELECT person_id, day_of_week, sum(workout_bool) AS workout_count FROM sheet
      WHERE day_of_week IS NOT NULL GROUP BY ALL)
SELECT person_id, day_of_week, workout_count,
    CAST(row_number() OVER (PARTITION BY person_id ORDER BY workout_count DESC,
                            day_of_week ASC) AS INTEGER) AS rank
FROM t"""

SHEET_HEADER_DRIFT_SQL = """
WITH f AS (
    SELECT grid_id, person_id, workbook, worksheet, fetched_at,
        list_sort(list_distinct(list_transform("values"[1], lambda x: lower(trim(x))))) AS cols
    FROM sheet_grids
), p AS (
    SELECT *, lag(grid_id) OVER w AS previous_grid_id, lag(cols) OVER w AS prev_cols
    FROM f WINDOW w AS (PARTITION BY person_id, workbook, worksheet ORDER BY fetched_at, grid_id)
)
SELECT grid_id, person_id, workbook, worksheet, previous_grid_id,
    list_sort(list_filter(cols, lambda c: NOT list_contains(prev_cols, c))) AS added,
    list_sort(list_filter(prev_cols, lambda c: NOT list_contains(cols, c))) AS removed
FROM p WHERE previous_grid_id IS NOT NULL AND cols IS DISTINCT FROM prev_cols"""

PAGE_FLAT_CTES = f"""
page_items AS (
    SELECT response_id, person_id, fetched_at,
        generate_subscripts(results, 1) - 1 AS pos, unnest(results) AS r
    FROM page_responses
),
flat AS (
    SELECT response_id, CAST(pos AS INTEGER) AS pos, r.id AS page_id, person_id,
        r.properties.Title.title[1]."text"."content" AS name,
        r.properties.date.date."start" AS date_text,
        CASE WHEN r.properties.rating.number <> 0 THEN r.properties.rating.number END AS rating,
        r.properties.workout_bool.number AS workout_bool,
        r.properties.hrs_outside.number AS hrs_outside,
        {weather_sql('r.properties.weather.rich_text[1]."text"."content"')} AS weather,
        r.last_edited_time AS last_edited_time, fetched_at
    FROM page_items
),
page_log AS (
    SELECT page_id, person_id, name,
        CASE WHEN regexp_full_match(left(date_text, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime(left(date_text, 10), '%Y-%m-%d') AS DATE) END AS date,
        rating, coalesce(workout_bool, 0.0) AS workout_bool,
        coalesce(hrs_outside, 0.0) AS hrs_outside, weather, last_edited_time, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY page_id
            ORDER BY last_edited_time DESC, fetched_at DESC, response_id DESC) AS rn FROM flat)
    WHERE rn = 1
)"""

PAGE_FLATTEN_SQL = f"""WITH {PAGE_FLAT_CTES}
SELECT response_id, pos, page_id, person_id, name, date_text, rating, workout_bool,
    hrs_outside, weather, last_edited_time FROM flat"""

PAGE_RESPONSE_INGEST_SQL = f"""WITH {PAGE_FLAT_CTES}
SELECT page_id, person_id, name, date, rating, workout_bool, hrs_outside, weather,
    last_edited_time FROM page_log"""

PAGE_EDIT_HISTORY_SQL = f"""WITH {PAGE_FLAT_CTES}
SELECT page_id, max(person_id) AS person_id, count(*) AS fetches,
    count(DISTINCT last_edited_time) AS versions,
    min(last_edited_time) AS first_edited, max(last_edited_time) AS last_edited,
    arg_min_null(rating, (last_edited_time, fetched_at, response_id)) AS first_rating,
    arg_max_null(rating, (last_edited_time, fetched_at, response_id)) AS last_rating,
    arg_min_null(rating, (last_edited_time, fetched_at, response_id))
        IS DISTINCT FROM arg_max_null(rating, (last_edited_time, fetched_at, response_id))
        AS rating_changed
FROM flat GROUP BY page_id"""

SOURCE_COVERAGE_SQL = f"""WITH {MERGED_LOG_CTES}, {SHEET_LOG_CTES}, {PAGE_FLAT_CTES},
c AS (SELECT DISTINCT person_id, date FROM merged),
s AS (SELECT DISTINCT person_id, date FROM sheet WHERE date IS NOT NULL),
p AS (SELECT DISTINCT person_id, date FROM page_log WHERE date IS NOT NULL),
u AS (
    SELECT person_id, date,
        max(src = 'c')::INT AS in_c, max(src = 's')::INT AS in_s, max(src = 'p')::INT AS in_p
    FROM (SELECT *, 'c' AS src FROM c UNION ALL SELECT *, 's' FROM s UNION ALL SELECT *, 'p' FROM p)
    GROUP BY person_id, date
)
SELECT person_id, sum(in_c)::BIGINT AS csv_days, sum(in_s)::BIGINT AS sheet_days,
    sum(in_p)::BIGINT AS page_days, count(*) AS all_days,
    count(*) FILTER (WHERE in_c + in_s + in_p >= 2) AS shared_days
FROM u GROUP BY person_id"""

SHEET_CSV_RECONCILE_SQL = f"""WITH {MERGED_LOG_CTES}, {SHEET_LOG_CTES},
sd AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id, date
                                                ORDER BY row_pos, grid_id) AS rn2
                   FROM sheet WHERE date IS NOT NULL) WHERE rn2 = 1
),
pairs AS (
    SELECT s.person_id, s.date, 'rating' AS column_name, s.rating AS sheet_value, m.rating AS csv_value
    FROM sd s JOIN merged m USING (person_id, date)
    UNION ALL
    SELECT s.person_id, s.date, 'workout_bool', s.workout_bool, m.workout_bool
    FROM sd s JOIN merged m USING (person_id, date)
    UNION ALL
    SELECT s.person_id, s.date, 'hrs_outside', s.hrs_outside, m.hrs_outside
    FROM sd s JOIN merged m USING (person_id, date)
)
SELECT * FROM pairs WHERE sheet_value IS DISTINCT FROM csv_value"""

MULTI_SOURCE_LOG_MERGE_SQL = f"""WITH {MERGED_LOG_CTES}, {SHEET_LOG_CTES}, {PAGE_FLAT_CTES},
sd AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id, date
                                                ORDER BY row_pos, grid_id) AS rn2
                   FROM sheet WHERE date IS NOT NULL) WHERE rn2 = 1
),
u AS (
    SELECT m.person_id, m.date, 'csv' AS source, e.exported_at AS stamp, 1 AS rnk,
        CAST(NULL AS VARCHAR) AS page_id, m.rating, m.workout_bool, m.hrs_outside, m.weather
    FROM merged m JOIN log_exports e USING (export_id)
    UNION ALL
    SELECT person_id, date, 'sheet', fetched_at, 2, NULL, rating, workout_bool, hrs_outside,
        weather FROM sd
    UNION ALL
    SELECT person_id, date, 'page', CAST(last_edited_time AS TIMESTAMPTZ), 3, page_id, rating,
        workout_bool, hrs_outside, weather FROM page_log WHERE date IS NOT NULL
)
SELECT person_id, date, source, rating, workout_bool, hrs_outside, weather,
    CAST(n_sources AS INTEGER) AS n_sources
FROM (SELECT *, row_number() OVER (PARTITION BY person_id, date
                                   ORDER BY stamp DESC, rnk DESC, page_id ASC) AS rn3,
             count(DISTINCT source) OVER (PARTITION BY person_id, date) AS n_sources
      FROM u)
WHERE rn3 = 1"""
