"""Hand-computed cases that pin the dashboard's rules, and properties.

Ramp: made-up rows 2030-03-01 .. 2030-03-15 whose metric is the day of the
month.
"""

import datetime

import pytest
from pyspark.sql import functions as F
from daybook.operators import dailylog, edits, habits, shots

SCHEMA = "person_id long, date date, rating double, workout_bool double, hrs_outside double"


def _day(d):
    return datetime.date(2030, 3, d)


def _ramp(spark, days=range(1, 16), value=lambda d: float(d), extra=()):
    rows = [(1, _day(d), value(d), 0.0, 0.0) for d in days] + list(extra)
    return spark.createDataFrame(rows, SCHEMA)


def test_edit_replay_letters(spark):
    # Made-up session: dates a, b, c, z; edits a<-9, reset, b<-6, b<-7.5,
    # z<-1 (no such day), c<-NULL.
    a, b, c, z = _day(1), _day(2), _day(3), _day(26)
    base = spark.createDataFrame([(1, a, 1.0, 0.0, 0.0, "x"), (1, b, 2.0, 0.0, 0.0, "x"),
                                  (1, c, 4.0, 0.0, 0.0, "x")],
                                 SCHEMA + ", weather string")
    log_edits = spark.createDataFrame([
        (1, 1, "set", a, "rating", 9.0), (1, 2, "reset", None, None, None),
        (1, 3, "set", b, "rating", 6.0), (1, 4, "set", b, "Rating ", 7.5),
        (1, 5, "set", z, "rating", 1.0), (1, 6, "set", c, "rating", None)],
        "entity long, seq long, op string, date date, column_name string, new_value double")
    got = {r.date: (r.rating, r.edited) for r in edits.apply_edits(base, log_edits).collect()}
    assert got == {a: (1.0, False), b: (7.5, True), c: (None, True)}
    count = edits.edit_counts(log_edits).first()
    assert (count.last_reset_seq, count.edits_since_reset) == (2, 4)


def test_conflicted_file_repairs_to_one_row(spark):
    bom = "\ufeff"
    lines = [(1, 1, "<<<<<<< HEAD", None, None, None, None, None),
             (1, 2, "Title", "date", "rating", "workout_bool", "hrs_outside", "weather"),
             (1, 3, "Pat’s Phone", "3-Mar-30", "7", "1", "2", "Sunny"),
             (1, 4, "=======", None, None, None, None, None),
             (1, 5, bom + "Title", "date", "rating", "workout_bool", "hrs_outside", "weather"),
             (1, 6, "Pat’s Phone", "3-Mar-30", "7", "1", "2", "Sunny"),
             (1, 7, ">>>>>>> abc123", None, None, None, None, None),
             (1, 8, None, None, None, None, None, None)]
    rows = spark.createDataFrame(lines, "export_id long, line_no long, Title string, "
                                 "date string, rating string, workout_bool string, "
                                 "hrs_outside string, weather string")
    repaired = dailylog.repaired_file_rows(rows).collect()
    assert [(r.row_label, r.line_no) for r in repaired] == [(0, 3)]


def test_day_score_and_shot_ratios(spark):
    df = spark.createDataFrame([(1, 2, "Yes", "No", "yes ", None, "0.5", "x"),
                                (1, 3, "No", "No", "No", "No", "0.25", "x")],
                               "export_id long, line_no long, habit_1 string, habit_2 string, "
                               "habit_3 string, habit_4 string, day_score string, stats string")
    audit = habits.score_audit(df.withColumn("person_id", F.lit(1))).collect()
    assert [(r.line_no, r.computed_score) for r in audit] == [(3, 0.0)]
    shot = spark.createDataFrame([(1, 1, 120.0, 80.0, 1000.0, 2000.0, None)],
                                 "export_id long, line_no long, ball_speed double, "
                                 "club_speed double, side_spin double, back_spin double, "
                                 "raw_spin_axis double").withColumn("club", F.lit("DR"))
    m = shots.derived_metrics(shot).first()
    assert m.smash_factor == pytest.approx(1.5) and m.spin_axis_deg == pytest.approx(30.0)
