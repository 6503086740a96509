"""Deals documents to shards of nearly equal size in bytes.

Documents are ordered by a hash of their text, then of their id, so copies are
neighbours. That order is cut into ranges at splitters: keys of a sample in which
large documents are likelier, taken at its quantiles. A range that turns out
overfull is sampled and split again. Each range is then numbered by one task, and
the totals of all ranges tell where each shard begins.

A shard begins between two groups of equal texts, unless a whole group would make
the shards' sizes differ too much. So all copies of a text share a shard, but for
very large groups.

A missing text is empty. Repeated rows, and rows without an id, are dealt like all
others. Other columns are ignored. A document larger than a shard's share fills one
alone, and shards may then stay empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.common import map_blocks, read_documents, written

RANGE_ROWS = 500_000  # documents that one task numbers; the driver holds one total for each so many
LEAST_RANGES = 64
SAMPLED = 32  # keys per range
KEY = np.dtype([("place", "i8"), ("row", "i8")])
SLACK = 200  # a group of up to one part in so many of a shard is kept together


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32, and place: upper half by the text, lower half by the id."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32).bitwiseOR(
            F.xxhash64("doc_id").bitwiseAND(2**32 - 1)).alias("place"),
        F.monotonically_increasing_id().alias("row"))  # lets even equal rows go to different ranges


def in_ranges(sizes: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``sizes`` with ``part``: how many splitters are no larger than a row's key."""
    def block(place, row, *others):
        keys = np.fromiter(zip(place, row), KEY, len(place))
        return [place, row, *others, np.searchsorted(splitters, keys, "right")]
    return map_blocks(sizes, ["place", "row", "doc_id", "size", "text_crc32"],
                      "place long, row long, doc_id long, size long, text_crc32 long, part int", lambda: block)


def new_splitters(ranges: DataFrame, full: list[int], mean: float, share: float) -> np.ndarray:
    """Keys that cut the ranges ``full`` into parts of about ``share``, at quantiles of a sample."""
    within = ranges.join(F.broadcast(ranges.sparkSession.createDataFrame([(p,) for p in full], "part int")), "part")
    sample = within.withColumn("chance", (F.col("size") + mean) * SAMPLED / share).filter(
        F.xxhash64("row", "place").bitwiseAND(2**31 - 1) / 2.0**31 < F.col("chance")).select(
        "part", "place", "row", F.greatest("chance", F.lit(1.0)).alias("weight")).toPandas()
    sample = sample.sort_values(["part", "place", "row"])
    passed = (sample.groupby("part").weight.cumsum() // SAMPLED).astype(int)
    first = passed > passed.groupby(sample.part).shift(fill_value=0)
    return np.fromiter(zip(sample.place[first], sample.row[first]), KEY, int(first.sum()))


def split(sizes: DataFrame, rows: int, total: int) -> tuple[DataFrame, pd.DataFrame]:
    """``sizes`` in ranges (part), none overfull, and each range's ``docs`` and ``bytes``."""
    # Each document also counts as one of mean size, so that a range of tiny ones isn't overfull either.
    mean, splitters = total / rows, np.zeros(0, KEY)
    share = 2 * total / max(LEAST_RANGES, rows / RANGE_ROWS)
    while True:
        ranges = in_ranges(sizes, splitters)
        totals = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("bytes"),
                                            F.max("size").alias("largest")).toPandas().sort_values("part")
        load = totals.bytes + (totals.docs - 1) * mean - totals.largest
        full = totals.part[load > 2 * share].tolist()
        new = new_splitters(ranges, full, mean, share) if full else splitters[:0]
        if not len(new):
            return ranges, totals
        splitters = np.union1d(splitters, new)


def in_order(sizes: DataFrame, rows: int, total: int) -> DataFrame:
    """``sizes`` with ``at`` and ``before``: documents and bytes before each one in the whole order."""
    ranges, totals = split(sizes, rows, total)
    starts = sizes.sparkSession.createDataFrame(
        [(int(p), int(d), int(b)) for p, d, b in zip(
            totals.part, totals.docs.cumsum() - totals.docs, totals.bytes.cumsum() - totals.bytes)],
        "part int, first_at long, first_before long")
    ordered = Window.partitionBy("part").orderBy("place", "row")
    return written(
        ranges.withColumn("at", F.row_number().over(ordered) - 1)
        .withColumn("before", F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(F.broadcast(starts), "part").select(
            "doc_id", "size", "text_crc32", F.shiftright("place", 32).alias("text"),
            (F.col("at") + F.col("first_at")).alias("at"), (F.col("before") + F.col("first_before")).alias("before")), "in_order")


def beginnings(placed: DataFrame, total: int, shards: int) -> list[int]:
    """Where in the whole order (``at``) each shard after the first begins: at the
    document, or small group of equal texts, nearest to its equal share of bytes."""
    marks = [total * k // shards for k in range(1, shards)]
    hit = placed.withColumn("mark", F.explode(F.filter(
        F.array(*map(F.lit, marks)), lambda m: m.between(F.col("before"), F.col("before") + F.col("size") - 1)))).collect()
    groups = {g.text: g for g in placed.filter(F.col("text").isin([h.text for h in hit])).groupBy("text").agg(
        F.min("at").alias("at"), F.min("before").alias("before"), F.sum("size").alias("size"),
        F.count(F.lit(1)).alias("docs")).collect()}
    found = []
    for h in sorted(hit, key=lambda h: h.mark):
        group = groups[h.text]
        at, before, size, docs = (group.at, group.before, group.size, group.docs) if (
            group.size * SLACK * shards <= total) else (h.at, h.before, h.size, 1)
        found.append(at + docs * (2 * (h.mark - before) > size))
    return found


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size (bytes of the text and 1), text_crc32, shard, and slot: the place within it, from 0."""
    sizes = written(sized(docs), "sizes")
    rows, total = sizes.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not rows:
        return sizes.selectExpr("doc_id", "size", "text_crc32", "0 shard", "0L slot")
    placed = in_order(sizes, rows, total)
    begin = F.array(*(F.lit(b).cast("long") for b in [0, *beginnings(placed, total, shards)]))
    shard = F.size(F.filter(begin, lambda b: b <= F.col("at"))) - 1
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") - F.get(begin, F.col("shard"))).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return balanced_shards(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' law", "shard", "slot", "cast(null as int) grown_shard")
