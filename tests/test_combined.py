"""Log versions, the joint day table and opening one worksheet."""

from pyspark.sql import functions as F

from daybook.operators.dailylog import day_versions
from daybook.operators.sheets import open_worksheet
from daybook.plans import activities, daily
from daybook.sources.tables import LOG_EXPORTS, LOG_ROWS, SHEET_GRIDS


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_versions_follow_changed_values(spark):
    # Made-up exports of one person: changed, unchanged, and back again.
    at = [F.to_timestamp(F.lit(f"2026-03-0{d} 12:00:00")) for d in range(1, 6)]
    exports = spark.range(1, 5).select(
        F.col("id").alias("export_id"), F.lit(9).cast("long").alias("person_id"),
        F.lit("daily_log").alias("kind"), F.lit("log.csv").alias("file_name"),
        F.element_at(F.array(*at), F.col("id").cast("int")).alias("exported_at"))
    line = lambda export, no, rating: (export, no, "Phone", "2026-03-01", rating, "1", "2", None)
    rows = spark.createDataFrame(
        [line(1, 2, "7"), line(1, 3, "1"), line(2, 2, "8"), line(2, 2, "8"), line(3, 2, "8.0"),
         line(4, 2, "7"), (4, 3, "Phone", None, "5", "1", "2", None)], LOG_ROWS)
    got = day_versions(rows, exports.to(LOG_EXPORTS)).orderBy("version").collect()
    assert [(r.version, r.rating, r.export_id, r.valid_from.day, r.valid_to and r.valid_to.day)
            for r in got] == [(1, 7.0, 1, 1, 2), (2, 8.0, 2, 2, 4), (3, 7.0, 4, 4, None)]


def test_last_versions_are_the_current_log(spark, sf_small):
    columns = ["person_id", "date", "rating", "workout_bool", "hrs_outside", "weather"]
    last = daily.daily_log_versions(spark, sf_small).where("valid_to IS NULL").select(columns)
    assert same_rows(last, daily.merged(spark, sf_small).select(columns))


def test_joint_days_repeat_no_source(spark, sf_small):
    days = activities.joint_day_table(spark, sf_small).cache()
    assert days.count() == days.select("person_id", "date").distinct().count()
    log = daily.merged(spark, sf_small)
    assert days.agg(F.sum("hrs_outside")).first() == log.agg(F.sum("hrs_outside")).first()
    shots = activities.shot_log(spark, sf_small).where("session_at IS NOT NULL AND person_id IS NOT NULL")
    assert days.agg(F.sum("shots")).first()[0] == shots.count()
    habits = activities.habit_log(spark, sf_small).where("person_id IS NOT NULL")
    assert days.agg(F.sum("habits_done")).first()[0] == habits.agg(F.sum("done_count")).first()[0]


def test_open_worksheet_takes_the_newest_fetch_as_it_is(spark):
    # Made-up grids: an older fetch, equal column names, short and long rows.
    grid = lambda i, name, values: (i, 1, "Book", name, None, values)
    grids = spark.createDataFrame([
        grid(1, "Log", [["old"], ["x"]]),
        grid(2, "Log", [["a ", "a ", ""], ["1"], ["", "2", "3", "4"]]),
        grid(3, "log", [["other"], ["y"]])], SHEET_GRIDS)
    got = open_worksheet(grids, 1, "Book", "Log").orderBy("row_pos", "column_pos").collect()
    assert [tuple(r) for r in got] == [
        (2, 1, 1, "a ", "1"), (2, 1, 2, "a ", None), (2, 1, 3, "", None),
        (2, 2, 1, "a ", ""), (2, 2, 2, "a ", "2"), (2, 2, 3, "", "3")]
    assert open_worksheet(grids, 1, "Book", "none").isEmpty()
