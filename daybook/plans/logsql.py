"""DuckDB SQL fragments that restate the daily log rules; the jobs' DuckDB
statements (used by the tests) are built from them."""

BOM = "﻿"


def number_sql(x: str) -> str:
    """Plain decimal/exponent numerals only; NaN and infinities excluded."""
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def date_sql(x: str) -> str:
    """d-MMM-yy (20yy), MMMM d, yyyy, yyyy-MM-dd, or ISO text by its first ten
    characters."""
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(regexp_replace({t}, '-([0-9]{{2}})$', '-20\\1'), '%d-%b-%Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%B %d, %Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}.*') "
            f"THEN CAST(try_strptime(left({t}, 10), '%Y-%m-%d') AS DATE) END)")


def long_date_sql(x: str) -> str:
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%B %d, %Y') AS DATE) END)")


def weather_sql(x: str) -> str:
    inner = f"regexp_replace(trim({x}), ' {{2,}}', ' ', 'g')"
    return (f"array_to_string(list_transform(string_split({inner}, ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def title_sql(x: str) -> str:
    return f"regexp_replace(regexp_replace(trim({x}), ' {{2,}}', ' ', 'g'), ' +’', '’', 'g')"


def blank_sql(x: str) -> str:
    return f"coalesce(trim({x}), '') = ''"


LINE_KIND_SQL = (
    "CASE WHEN starts_with(Title, '<<<<<<<') OR starts_with(Title, '=======') "
    "OR starts_with(Title, '>>>>>>>') THEN 'marker' "
    f"WHEN trim(regexp_replace(Title, '^{BOM}', '')) = 'Title' THEN 'header' "
    f"WHEN {blank_sql('Title')} AND {blank_sql('date')} AND {blank_sql('rating')} "
    f"AND {blank_sql('workout_bool')} AND {blank_sql('hrs_outside')} AND {blank_sql('weather')} "
    "THEN 'empty' ELSE 'data' END")

# CTEs: kinds -> typed data lines -> merged log (newest export per day).
MERGED_LOG_CTES = f"""
kinds AS (
    SELECT r.*, {LINE_KIND_SQL} AS line_kind FROM log_rows r
),
typed AS (
    SELECT k.export_id, k.line_no, e.person_id, e.exported_at,
        {date_sql('k.date')} AS date,
        {title_sql('k.Title')} AS title,
        {number_sql('k.rating')} AS rating,
        coalesce({number_sql('k.workout_bool')}, 0.0) AS workout_bool,
        coalesce({number_sql('k.hrs_outside')}, 0.0) AS hrs_outside,
        {weather_sql('k.weather')} AS weather
    FROM kinds k LEFT JOIN log_exports e USING (export_id)
    WHERE k.line_kind = 'data'
),
merged AS (
    SELECT person_id, date, title, rating, workout_bool, hrs_outside, weather,
        export_id, line_no
    FROM (SELECT *, row_number() OVER (PARTITION BY person_id, date
            ORDER BY exported_at DESC, export_id DESC, line_no ASC) AS rn
          FROM typed WHERE date IS NOT NULL)
    WHERE rn = 1
)"""


def with_merged(select: str) -> str:
    """A DuckDB statement over the merged-log CTEs."""
    return f"WITH {MERGED_LOG_CTES}\n{select}"
