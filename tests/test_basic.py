"""Generic operations on small made-up tables."""

import datetime

from daybook.operators import basic, sheets


def test_keyed_update_never_inserts(spark):
    df = spark.createDataFrame([(1, datetime.date(2030, 1, 1), 2.0),
                                (2, datetime.date(2030, 1, 2), 3.0),
                                (3, None, 4.0)], "p long, date date, h double")
    got = basic.keyed_update(df, "date", "2030-01-01", "h", 0).orderBy("p").collect()
    assert [r.h for r in got] == [0.0, 3.0, 4.0]
    same = basic.keyed_update(df, "date", "2031-01-01", "h", 0).orderBy("p").collect()
    assert [r.h for r in same] == [2.0, 3.0, 4.0]


def test_project_rename_and_slices(spark):
    df = spark.createDataFrame([(datetime.date(2030, 3, d), d) for d in range(1, 16)]
                               + [(None, 99)], "date date, v long")
    assert basic.project_rename(df, {"v": "value"}).columns == ["value"]
    assert basic.date_slice(df, "2030-03-10").count() == 6
    assert basic.date_between(df, "2030-03-01", "2030-03-07").count() == 7
    assert df.select(basic.month_floor()).first()[0] == datetime.date(2030, 3, 1)


def test_header_promotion_short_rows(spark):
    # A made-up grid: header, a full row and a short row.
    grid = [(1, 7, "wb", "ws", datetime.datetime(2030, 1, 1),
             [["Rating", "date"], ["5", "2030-03-03"], ["6"]])]
    df = spark.createDataFrame(grid, "grid_id long, person_id long, workbook string, "
                               "worksheet string, fetched_at timestamp, "
                               "values array<array<string>>")
    picked = basic.select_worksheet(df, "wb", "ws")
    rows = sheets.type_grid_rows(sheets.grid_cells(picked)).orderBy("row_pos").collect()
    assert [(r.row_pos, r.rating, r.date, r.day_of_week) for r in rows] == [
        (1, 5.0, datetime.date(2030, 3, 3), "Sunday"), (2, 6.0, None, None)]
