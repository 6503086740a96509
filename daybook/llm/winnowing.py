"""Document fingerprints by winnowing.

Every run of K words is hashed. Of each WINDOW successive hashes the smallest
is kept, the rightmost one if several tie, together with its position. Two
texts that share K + WINDOW - 1 words in a row therefore always share a
fingerprint hash, and its positions say where.

Texts with fewer than K words have one hash for all their words. Null and
empty texts count as one empty word. Repeated rows are texts of their own. Everything here is a built-in function
of whole rows, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.common import read_documents, written

K = 5
WINDOW = 8
GROUP_BITS = 9  # documents are compared with their neighbours in groups of 512 ids


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row, although the inner
    lambdas of ``body`` use it for every element."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """Selected hashes in text order: array of (at, hash), ``at`` in words."""
    words = F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+")

    def grams(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - K, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *(F.get(hashes, i + j) for j in range(K))))

    def select(hashes: Column) -> Column:
        # The low bits hold the position, counted down, so that the smallest
        # number is the smallest hash and among equal ones the rightmost.
        ranked = F.transform(hashes, lambda h, i: F.shiftleft(h.bitwiseAND(0xFFFFFFFF), 31)
                             + (F.lit(2 ** 31 - 1) - i))

        def minima(r: Column) -> Column:
            last = F.greatest(F.size(r) - WINDOW, F.lit(0))
            return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.least(
                F.get(r, i), *(F.get(r, i + j) for j in range(1, WINDOW)))))

        return F.transform(let(ranked, minima), lambda m: let(
            (F.lit(2 ** 31 - 1) - m.bitwiseAND(2 ** 31 - 1)).cast("int"),
            lambda at: F.struct(at.alias("at"), F.get(hashes, at).alias("hash"))))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), grams), select)


def likeness(a: Column, b: Column) -> Column:
    """Shared share of two fingerprints' distinct hashes, 0 to 1."""
    def share(sets: Column) -> Column:
        both = F.size(F.array_intersect(sets[0], sets[1]))
        return both / (F.size(sets[0]) + F.size(sets[1]) - both)
    return let(F.array(F.array_distinct(a["hash"]), F.array_distinct(b["hash"])), share)


def as_text(marks: Column) -> Column:
    """A fingerprint as ``position:hash`` items."""
    return F.concat_ws(" ", F.transform(marks, lambda m: F.concat_ws(":", m["at"], F.hex(m["hash"]))))


def group_borders(ids: DataFrame) -> DataFrame:
    """For the smallest id of each group, the next smaller id of all (``next_id``);
    for the very smallest, the largest. One row per group of ids.

    Groups are ordered inside ranges of ids, one per task, and then the ranges
    by their ends. So no task sorts all groups, however far apart the ids are.
    """
    ends = (F.max("head").alias("head"), F.min("tail").alias("tail"))
    groups = written(ids.select(F.shiftright("doc_id", GROUP_BITS).alias("g"),
                                F.col("doc_id").alias("head"), F.col("doc_id").alias("tail"))
                     .groupBy("g").agg(*ends).repartitionByRange("g")
                     .withColumn("part", F.spark_partition_id()), "id_groups")
    inner = groups.withColumn("next_id", F.lead("head").over(
        Window.partitionBy("part").orderBy(F.desc("g")))).filter("next_id is not null")
    every = Window.orderBy(F.desc("part"))  # one row per task
    outer = groups.groupBy("part").agg(*ends).withColumn("next_id", F.coalesce(
        F.lead("head").over(every), F.first("head").over(every)))
    return inner.select("tail", "next_id").union(outer.select("tail", "next_id"))


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, marks and the next document's text and marks, in descending
    order of ids; the first follows the last. A row without an id has no next."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = docs.filter("doc_id is not null")
    marked = (placed.withColumn("g", F.shiftright("doc_id", GROUP_BITS)).repartition("g")
              .withColumn("marks", fingerprint(F.col("text"))))
    order = Window.partitionBy("g").orderBy(F.desc("doc_id"), "text")
    inside = (marked.select("doc_id", "text", "marks", *(
        F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "marks")))
        .filter("next_text is not null"))
    borders = group_borders(placed.select("doc_id"))
    last = (placed.join(borders, F.col("doc_id") == F.col("tail"))
            .groupBy("doc_id", "next_id").agg(F.max("text").alias("text")))
    first = (placed.join(borders.select(F.col("next_id").alias("doc_id")), "doc_id")
             .groupBy(F.col("doc_id").alias("next_id")).agg(F.min("text").alias("next_text")))
    across = last.join(first, "next_id").select(
        "doc_id", "text", fingerprint(F.col("text")).alias("marks"),
        "next_text", fingerprint(F.col("next_text")).alias("next_marks"))
    alone = docs.filter("doc_id is null").select(
        "doc_id", "text", fingerprint(F.col("text")).alias("marks"),
        F.lit("").alias("next_text"), fingerprint(F.lit("")).alias("next_marks"))
    return inside.union(across).union(alone)


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, whose last third is
    replaced by the start of the next document, with their likeness."""
    n = F.char_length("text")
    tail = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - tail),
                      F.substring(F.col("next_text"), F.lit(1), tail))
    rows = with_next(docs).select("doc_id", n.cast("long").alias("n_chars"), "marks", "next_marks",
                                  edited.alias("edited"))
    return rows.select("doc_id", "n_chars", "marks", "next_marks",
                       F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                       fingerprint(F.col("edited")).alias("edited_marks")).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return fingerprint_report(read_documents(spark, data_dir))
