"""Landing folder intake over files made up for the test."""

import datetime
import json
from daybook.plans import intake
from daybook.sources.tables import EXPORT_FILES

HEADER = "Title,date,rating,workout_bool,hrs_outside,weather"


def page(day, rating=7.0):
    return {"id": "p", "last_edited_time": "2026-01-01", "properties": {
        "date": {"date": day and {"start": day}}, "rating": {"number": rating}}}


def made_up_files():
    """(content, kind, entries, dated entries or None if unreadable) of odd and ordinary files."""
    csv = f'﻿{HEADER}\r\nTab,3-Mar-26,7,1,2,"Sun, then ""rain""\nlater"\r\nTab,TBD,7,1,2,x\r\n,,,,,'
    sheet = json.dumps({"workbook": "w", "worksheet": "s", "values": [["rating", "date"], ["7", "2026-03-04"], ["5"]]})
    response = json.dumps({"results": [page("2026-03-05T10:00:00Z"), page(None), page("never")], "has_more": False})
    return [
        (csv, "daily_log", (2, 1)), (f"{HEADER}\n", "daily_log", (0, 0)), ("", "daily_log", None),
        ("Tab,3-Mar-26,7,1,2,x", "daily_log", None), (f"<<<<<<< HEAD\n{HEADER}\nTab,2026-03-0", "daily_log", (1, 0)),
        (sheet, "worksheet", (2, 1)), (sheet[:-1], "worksheet", None), (sheet + sheet, "worksheet", None),
        (sheet + " x", "worksheet", None), ('{"values": []}', "worksheet", None), ('{"values": [["date"]]}', "worksheet", (0, 0)),
        ('{"values": "none"}', "worksheet", None), ("Too many requests", "worksheet", None), ("[]", "worksheet", None),
        (response, "page_response", (3, 1)), (response[:-30], "page_response", None), ('{"results": []}', "page_response", (0, 0)),
        ('{"message": "not found"}', "page_response", None), ("", "page_response", None), ("null", "page_response", None)]


def land(spark, folder, files):
    rows = [(i, person, kind, "same name", datetime.datetime(2026, 4, day), content) for i, person, kind, day, content in files]
    spark.createDataFrame(rows, EXPORT_FILES).repartition(3).write.mode("append").parquet(f"{folder}/export_files.parquet")


def test_files_are_reported_loaded_once_and_quarantined(spark, scratch):
    made = made_up_files()
    land(spark, scratch, [(i, 1, kind, 10, text) for i, (text, kind, _) in enumerate(made)])
    store = f"{scratch}/store"
    got = {r.export_id: r for r in intake.export_folder_intake(spark, scratch, store).collect()}
    assert len(got) == len(made)
    for i, (_, kind, counts) in enumerate(made):
        assert (got[i].status, got[i].entries, got[i].dated_entries) == (
            ("loaded", *counts) if counts else ("unreadable", 0, 0)), made[i]
    assert got[0].first_date == got[0].last_date == datetime.date(2026, 3, 3)

    # Later arrivals: one copy by the same person, one that another person has too, one older than its copy.
    land(spark, scratch, [(100, 1, "daily_log", 11, made[0][0]), (101, 2, "daily_log", 11, made[0][0]),
                          (102, 2, "daily_log", 9, made[0][0]), (103, 1, "worksheet", 10, made[5][0])])
    for _ in range(2):
        got = {r.export_id: r.status for r in intake.export_folder_intake(spark, scratch, store).collect()}
        assert [got[i] for i in (0, 5, 100, 101, 102, 103)] == ["loaded", "loaded", "duplicate", "duplicate", "loaded", "duplicate"]
        log = spark.read.parquet(f"{store}/landing_log")
        assert {r.export_id: r["count"] for r in log.groupBy("export_id").count().collect()} == {
            102: 2, **{i: counts[0] for i, (_, _, counts) in enumerate(made) if counts and counts[0]}}
        bad = spark.read.parquet(f"{store}/landing_quarantine")
        assert sorted(r.export_id for r in bad.collect()) == [i for i, m in enumerate(made) if not m[2]]
    assert [r.weather for r in log.where("export_id = 0 and date is not null").collect()] == ['Sun, Then "rain"\nlater']
