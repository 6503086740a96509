"""Column functions against plain Python on made-up values, odd ones
included."""

import math
import random
import struct

import pytest

from daybook.functions import (
    normalise_title,
    normalise_weather,
    parse_log_date,
    parse_number,
    weekday_label,
)


def _neighbours(v):
    bits = struct.unpack("<q", struct.pack("<d", v))[0]
    return [struct.unpack("<d", struct.pack("<q", bits + d))[0] for d in (-1, 0, 1)]


def _python_text(v):
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    return f"{v:.2f}"


def test_parse_number_rules(spark):
    # Made-up cells, dirty ones included.
    cells = [" 7 ", "1e3", "", "nan", "7d", "1,000", "-0.5", ".5", "6.7e0", "inf", None,
             "n/a", "+2", "1e400", "7."]
    want = [7.0, 1000.0, None, None, None, None, -0.5, 0.5, 6.7, None, None, None, 2.0,
            None, 7.0]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(parse_number("c")).collect()] == want


def test_parse_log_date_rules(spark):
    import datetime
    d = datetime.date(2030, 3, 3)
    cells = ["3-Mar-30", "March 3, 2030", "2030-03-03T23:30:00-05:00", "31-Feb-30", "",
             None, "TBD", " 2030-03-03 ", "03-mar-30", "2030-3-3", "3-Mar-99"]
    want = [d, d, d, None, None, None, None, d, d, None, datetime.date(2099, 3, 3)]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(parse_log_date("c")).collect()] == want


def test_labels(spark):
    df = spark.createDataFrame([("  partly   CLOUDY ", "Ann ’s  Phone ", " mon"),
                                (None, "Ann’s Phone", "Tuesday"),
                                ("sunny", None, "funday")], "w string, t string, d string")
    got = df.select(normalise_weather("w"), normalise_title("t"), weekday_label("d")).collect()
    assert [tuple(r) for r in got] == [("Partly Cloudy", "Ann’s Phone", "Monday"),
                                       (None, "Ann’s Phone", "Tuesday"),
                                       ("Sunny", None, None)]
