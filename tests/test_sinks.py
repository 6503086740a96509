"""Published tables: a plain read gives the rows of one run, the newest."""

import pytest

from daybook.plans import daily
from daybook.session import new_run_id
from daybook.sources import publish


def test_each_run_replaces_the_table(spark, scratch):
    first, second = new_run_id(), new_run_id()
    path = publish(spark.createDataFrame([(1,)], "v long"), scratch, "t", first)
    assert [r.v for r in spark.table("t").collect()] == [1]
    publish(spark.createDataFrame([(2, "x"), (3, "y")], "v long, w string"), scratch, "t", second)
    assert sorted(tuple(r) for r in spark.table("t").collect()) == [(2, "x"), (3, "y")]
    assert [r.v for r in spark.read.parquet(path).collect()] == [1]  # for readers that began before
    with pytest.raises(Exception):
        publish(spark.createDataFrame([(4,)], "v long"), scratch, "t", second)
    assert spark.table("t").count() == 2


def test_ingest_replaces_log_and_quarantine(spark, sf_small, scratch):
    for _ in range(2):
        out = daily.daily_log_ingest(spark, sf_small, out_root=scratch)
        assert sorted(map(repr, spark.table("daily_log").collect())) == sorted(map(repr, out.collect()))
        bad = spark.table("log_quarantine")
        assert bad.count() == daily.typed_log(spark, sf_small).where("date IS NULL").count()
