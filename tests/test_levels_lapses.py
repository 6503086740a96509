"""Rating levels against all possible splits; lapse alerts over streams with restarts."""

import datetime
import functools
import os
import random

import numpy as np
import pytest

from daybook.operators import dailylog, levels
from daybook.plans import daily, history
from daybook.sources import read_table
from daybook.streaming import lapses


def best_split(x: list[float]) -> tuple[int, ...]:
    """The cheapest of all splits, tried one by one."""
    n, least = len(x), levels.LEAST
    if n < 2 * least:
        return (0,)
    price = 2 * sum((a - b) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2 * np.log(n)

    @functools.cache
    def spread(a, b):
        mean = sum(x[a:b]) / (b - a)
        return sum((v - mean) ** 2 for v in x[a:b])

    def splits(a):
        yield (a,)
        for b in range(a + least, n - least + 1):
            for rest in splits(b):
                yield (a, *rest)
    costs = {s: sum(spread(a, b) + price for a, b in zip(s, (*s[1:], n))) for s in splits(0)}
    low = min(costs.values())
    return min((s for s, c in costs.items() if c < low + 1e-6), key=lambda s: (len(s), s))


def test_levels_equal_the_cheapest_of_all_splits(monkeypatch):
    monkeypatch.setattr(levels, "LEAST", 3)
    rng = random.Random(4)
    for n in [1, 2, 5, 6, 9, *[18] * 25]:
        x = [rng.choice([5.0, 5.5, 6.0]) + 3 * (rng.random() < 0.5) * (i > n // 2) for i in range(n)]
        assert levels.level_starts(np.array(x)) == best_split(x)
    assert levels.level_starts(np.full(30, 7.0)) == (0,)


def test_rating_levels(spark):
    day = lambda i: datetime.date(2030, 1, 1) + datetime.timedelta(days=2 * i)
    rows = [(1, day(i), 4.0 + i % 2 * 0.5 if i < 40 else 8.0 + i % 2 * 0.5) for i in range(100)]
    rows += [(1, day(200), None), (2, day(3), 6.0), (3, day(1), None), (None, day(1), 5.0), (4, None, 5.0)]
    got = levels.rating_levels(spark.createDataFrame(rows, "person_id long, date date, rating double").repartition(4))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, day(0), day(39), 40, 4.25, None), (1, 2, day(40), day(99), 60, 8.25, 4.0),
        (2, 1, day(3), day(3), 1, 6.0, None)]


def test_rating_levels_merge_ratings_alone(spark, sf_small):
    """No cell but the rating is shuffled, and the levels are those of the whole log."""
    job = history.rating_levels(spark, sf_small)
    plan = job._jdf.queryExecution().optimizedPlan().toString()
    merge = next(line for line in plan.splitlines() if "max_by" in line)
    assert "rating" in merge and not any(c in merge for c in ("Title", "workout_bool", "hrs_outside", "weather"))
    whole = levels.rating_levels(daily.merged(spark, sf_small))
    assert sorted(map(repr, job.collect())) == sorted(map(repr, whole.collect()))


def test_merge_of_some_values(spark):
    """The same days and winners as in the whole log, on odd lines too."""
    at = lambda day: datetime.datetime(2030, 1, day)
    # Made-up lines: two exports of a day, null and blank cells, a repeated line, unknown people.
    rows = [(1, 1, at(1), 1, "Pad", "1-Jan-30", "7", "1", "2", "Sunny"), (2, 1, at(2), 1, "Pad", "1-Jan-30", None, "0", "", "rainy"),
            (2, 2, at(2), 1, None, "2-Jan-30", "x", None, None, None), (2, 2, at(2), 1, None, "2-Jan-30", "x", None, None, None),
            (3, 1, at(3), 2, "Pad", "someday", "5", "1", "1", None), (4, 1, None, None, "Pad", "3-Jan-30", "5", "1", "1", None),
            (4, 2, None, None, "Pad", "3-Jan-30", "6", "1", "1", None), (5, 1, at(3), 2, "Pad", None, "5", "1", "1", None)]
    lines = spark.createDataFrame(rows, "export_id long, line_no long, exported_at timestamp, person_id long, Title string, "
                                        "date string, rating string, workout_bool string, hrs_outside string, weather string")
    whole = dailylog.merge_raw_lines(lines, keep_stamp=True)
    for values in (["rating"], ["title", "workout_bool"], []):
        some = dailylog.merge_raw_lines(lines, keep_stamp=True, values=values)
        assert some.columns == ["person_id", "date", *values, "exported_at"]
        assert sorted(map(repr, some.collect())) == sorted(map(repr, whole.select(some.columns).collect()))
    assert whole.count() == 3


def expected_lapses(spark, data_dir):
    lines = read_table(spark, data_dir, "log_rows").join(read_table(spark, data_dir, "log_exports"), "export_id")
    typed = lines.select("person_id", "exported_at", lapses.parse_log_date("date").alias("date")).toPandas()
    today = typed.exported_at.max().date()
    last = typed.dropna(subset=["date"]).groupby("person_id").date.max()
    return {(p, d, (today - d).days) for p, d in last.items() if (today - d).days > 7}


def test_an_alert_is_withdrawn_once_the_person_logs_again(spark):
    # Made-up latest dates: person 1 stops, while person 2 goes on.
    stamp = lambda d: datetime.datetime(2030, 1, d)
    latest = [(1, stamp(1).date(), stamp(1)), (2, stamp(20).date(), stamp(20)), (3, None, stamp(2)), (None, stamp(1).date(), None)]
    lapsed = lapses.lapsed_people(spark.createDataFrame(latest, lapses.LATEST))
    assert [tuple(r) for r in lapsed.collect()] == [(1, stamp(1).date(), stamp(20).date())]
    before = spark.createDataFrame([(1, stamp(1).date(), stamp(9).date(), True, "n1")], lapses.ALERT.simpleString()[7:-1] + ",run_id:string")
    assert lapses.alert_changes(lapsed, before).collect() == []
    back = lapses.lapsed_people(spark.createDataFrame([*latest, (1, stamp(19).date(), stamp(19))], lapses.LATEST))
    assert [(r.person_id, r.raised) for r in lapses.alert_changes(back, before).collect()] == [(1, False)]
