"""How quality filters interact when they are applied in every possible order.

A document's failures are a mask of one bit per filter. Documents are counted by part
and mask, which leaves 32 cells a part, whatever the number of documents. Each cell is
folded over all 120 orders: the first filter of an order that fails removes the cell's
documents, later ones find them gone. A part's cells are then summed element by element.

The filters, with words being runs without white space:

- A: fewer than 200 words;
- B: less than half of the words are distinct;
- C: more than 2 % of the characters are capitals A to Z;
- D: has one of #$%&*|;
- E: a document with a smaller id has the same text.

A missing text is empty. A document without an id has no copies with smaller ids, is no
copy to others, and has no labels. Repeated rows count each, and are no copies of each other.
Of repeated labels the largest counts. Other columns are ignored.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import read_documents, read_labels, written

FILTERS = "ABCDE"
ORDERS = ["".join(o) for o in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

FAILURES = r"""
    if(size(words) < 200, 1, 0)
    + if(100L * size(array_distinct(words)) < 50L * size(words), 2, 0)
    + if(100L * regexp_count(text, '[A-Z]') > 2L * char_length(text), 4, 0)
    + if(text rlike '[#$%&*|]', 8, 0)"""

#: The steps of one order: what each filter (a bit) does to the n documents of a mask.
FOLD = """
    transform(orders, o -> aggregate(o,
      named_struct('left', true, 'steps', cast(array() as array<struct<
        kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)),
      (so_far, bit) -> named_struct(
        'left', so_far.left and mask & bit = 0,
        'steps', array_append(so_far.steps, named_struct(
          'kept', if(so_far.left and mask & bit = 0, n, 0L),
          'removed', if(so_far.left and mask & bit > 0, n, 0L),
          'redundant', if(not so_far.left and mask & bit > 0, n, 0L),
          'unique_fails', if(mask = bit, n, 0L),
          'good_lost', if(so_far.left and mask & bit > 0, good, 0L),
          'toxic_lost', if(so_far.left and mask & bit > 0, toxic, 0L)))),
      so_far -> so_far.steps))"""

ADDED = "named_struct(" + ", ".join(f"'{c}', x.{c} + y.{c}" for c in COUNTS) + ")"

#: Per filter, what it removes over all orders and steps.
SHAPLEY = """
    transform(array(1, 2, 4, 8, 16), f -> aggregate(
      zip_with(flatten(orders), steps, (bit, s) -> if(bit = f, s.removed, 0L)), 0L, (total, x) -> total + x))"""


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, part and mask of every document: bits 1, 2, 4, 8, 16 for A to E."""
    own = written(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.expr(r"regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0)"))
        .select("doc_id", "part", F.expr(FAILURES).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), "failures")
    # The first document of each text is looked up by its id too, so copies spread over all tasks.
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return own.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.expr("mask + if(first or doc_id is null, 0, 16)").alias("mask"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (source), filter_order and step (1 to 5): documents kept, removed,
    redundant (fail, but were removed before), unique_fails (fail no other filter),
    good_lost and toxic_lost (removed, by label), and shapley: what the filter removes
    summed over all orders."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    cells = failures(docs).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("toxic") == 1).alias("toxic"))
    orders = docs.sparkSession.createDataFrame([([[1 << FILTERS.index(f) for f in o] for o in ORDERS],)], "orders array<array<int>>")
    folded = cells.crossJoin(F.broadcast(orders)).select("part", "orders", F.flatten(F.expr(FOLD)).alias("steps"))
    # A part has 32 cells at most.
    summed = folded.groupBy("part", "orders").agg(F.collect_list("steps").alias("cells")).select("part", "orders", F.expr(
        f"aggregate(slice(cells, 2, 32), cells[0], (a, b) -> zip_with(a, b, (x, y) -> {ADDED}))").alias("steps"))
    names = F.array(*map(F.lit, ORDERS))
    return summed.withColumn("shapley", F.expr(SHAPLEY)).select("part", "orders", "shapley", F.posexplode("steps").alias("at", "s")).select(
        "part", F.get(names, F.expr("int(at div 5)")).alias("filter_order"), F.expr("at % 5 + 1").alias("step"), "s.*",
        F.expr("shapley[int(log2(orders[int(at div 5)][at % 5]))]").alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by source."""
    return filter_audit(read_documents(spark, data_dir), read_labels(spark, data_dir))
