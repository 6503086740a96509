"""Values and shapes that must not change how results are computed: very large
and small numbers, long chains, long histories."""

import datetime
import re

import pytest

from daybook.operators import history, identity

LOG = "person_id long, date date, rating double, workout_bool double, hrs_outside double"


def made_up_log(spark, ratings):
    start = datetime.date(2030, 1, 1)
    return spark.createDataFrame(
        [(1, start + datetime.timedelta(days=i), r, 0.0, 0.0) for i, r in enumerate(ratings)], LOG)


def test_long_chain_is_one_group(spark):
    # Person i shares one title with i - 1 and another with i + 1.
    edges = spark.range(300).selectExpr("id AS person_id", "inline(array(struct("
                                        "string(id) AS title), struct(string(id + 1) AS title)))")
    groups = identity.components(edges).collect()
    assert len(groups) == 300
    assert {(r.group_id, r.group_size) for r in groups} == {(0, 300)}


@pytest.mark.parametrize("alpha", [0.02, 0.3, 0.95])
def test_smoothed_rating_is_the_recurrence(spark, alpha):
    ratings = [None if i % 11 == 0 else 4 + i * 7 % 13 / 2 for i in range(900)]
    want, ema = [], None
    for r in ratings:
        if r is not None:
            ema = r if ema is None else alpha * r + (1 - alpha) * ema
        want.append(ema)
    got = history.smoothed_rating(made_up_log(spark, ratings), alpha).orderBy("date").collect()
    assert [r.ema for r in got] == [w if w is None else pytest.approx(w) for w in want]
