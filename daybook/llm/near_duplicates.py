"""Groups documents whose word n-grams have a Jaccard likeness of a given percentage.

Each text becomes its set of n-gram hashes in ascending order. Equal sets
are one group from the start, and only one document of each goes on. The rest
is an exact join with prefixes of these ordered sets:

- Hashes are taken in one order for all documents: rare ones first, then the
  frequent ones (boilerplate, families of copies), each by value. An alike set
  lacks at most ``misses`` of a set's hashes. So two alike sets share at least
  one of their first ``misses + 1``, and single hashes are indexed that far.
- Prefixes of documents without so many rare hashes go on into the frequent
  ones, where a single hash would bring together too many documents. There,
  every COMBINED neighbouring hashes are indexed together, and the prefix is
  long enough that an alike set can't lack all of these combinations.

Which hashes count as frequent changes the speed alone, as any fixed choice gives
a valid order. So they are kept as a bitmap of fixed size, in which a few rare ones
may count as frequent, but no frequent one is missed. Another such bitmap finds the
documents whose whole sets are needed, so that no text is shuffled. Candidates are compared by their whole sets.

Alike documents that share a rare hash meet through one. So those that meet
through a combination only lack all of each other's rare hashes. A document with
many of these can't be like one of its own size, and isn't compared with it.

Documents of a bucket are compared with its most central one first. Where a bucket
then still holds several groups, all documents outside its largest group are
compared with those of other groups. So no link between groups is lost, and
families of copies don't give all their pairs. In large buckets, only documents meet
whose marks differ in few places: a set marks each of MARKS places that an odd number
of its hashes falls on, so that two sets' marks never differ in more places than the sets
do in hashes. Texts that stand apart from a large family thus give few pairs with it.

Texts with fewer words than an n-gram have one hash for all their words. Null and
empty texts have none and are linked with nothing. Documents need unique ids;
repeated rows count as one. Rows without an id link nothing; they get the group of the
documents with an equal set, if there are any.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import map_blocks, map_rows, read_documents, written
from daybook.llm.rolling import WordHashes, scrambled, stretches
from daybook.operators.identity import connected
from daybook.session import work_dir

COMBINED = 3
FREQUENT = 10  # more documents than this make a hash frequent
MARKS = 512  # places for the marks of a set; much longer sets are told apart less well
BITS = 25  # last bits of a hash or id, its place in a bitmap; bounds what each task is sent


class Likeness(NamedTuple):
    """When documents are alike: by n-grams of ``shingle`` words, of which they
    share at least ``percent`` of all that either has."""
    shingle: int = 4
    percent: int = 85

    def misses(self, n: int) -> int:
        """Most hashes of a set of ``n`` that an alike set can lack."""
        return n - -(-self.percent * n // 100)

    def breaks(self, n: int, rare: int) -> int:
        """Most neighbouring combinations that an alike set can lack, if it also
        lacks the ``rare`` hashes that aren't combined.

        A lacking hash breaks COMBINED of them, an additional one of the other set
        one fewer. Both sets differ in at most (100 - percent) / percent * n.
        """
        return (COMBINED - 1) * ((100 - self.percent) * n // self.percent - rare) + self.misses(n) - rare

    def enough(self, common: str, n: str, m: str) -> str:
        """SQL: whether ``common`` equal hashes make sets of ``n`` and ``m`` alike."""
        return f"{100 + self.percent} * ({common}) >= {self.percent} * ({n} + {m})"

    def near(self, marks_a: str, marks_b: str, n: str, m: str) -> str:
        """SQL: whether sets of ``n`` and ``m`` with these marks can be alike."""
        differ = " + ".join(f"bit_count({marks_a}[{i}] ^ {marks_b}[{i}])" for i in range(MARKS // 64))
        return f"{100 + self.percent} * ({differ}) <= {100 - self.percent} * ({n} + {m})"


def ordered_sets(docs: DataFrame, like: Likeness, output: str, row) -> DataFrame:
    """``output`` columns from ``row(doc_id, set)`` of each document, where the
    set is an ascending array of unsigned hashes."""
    def make():
        hashes = WordHashes()

        def block(ids, texts):
            lowered = [(t or "").encode().lower().decode() for t in texts]
            flat, sizes = hashes.flat(lowered)
            grams, end, out = stretches(flat, like.shingle), 0, []
            for doc_id, text, n in zip(ids, lowered, sizes.tolist()):
                found = grams[end:end + n - like.shingle + 1] if n >= like.shingle else np.array(
                    [xxhash.xxh3_64_intdigest(b" ".join(text.encode().split()))] * (n > 0), np.uint64)
                out.append(row(doc_id, np.unique(found)))
                end += n
            return list(zip(*out))
        return block
    return map_blocks(docs, ["doc_id", "text"], output, make)


def marks(s: np.ndarray) -> np.ndarray:
    """Bits of the places that an odd number of the hashes falls on."""
    times = np.bincount((s % np.uint64(MARKS)).astype(np.int64), minlength=MARKS)
    return np.packbits((times & 1).astype(np.uint8)).view(np.int64)


def summary(doc_id: int, s: np.ndarray, like: Likeness) -> tuple:
    """Size, digest, marks and first hashes of a set, twice as many as mostly needed."""
    digest = [int(x.sum().view(np.int64)) if len(s) else 0
              for x in (scrambled(s), scrambled(s + np.uint64(1)))]
    return doc_id, len(s), *digest, marks(s), s[:2 * like.misses(len(s)) + 2].view(np.int64)


def combinations(frequent: np.ndarray, n: int, like: Likeness) -> np.ndarray:
    """Hashes of neighbouring frequent hashes, as many as the guarantee needs
    for a set of ``n``."""
    padded = np.concatenate([frequent, np.zeros(COMBINED - 1, np.uint64)])
    return stretches(padded[:like.breaks(n, n - len(frequent)) + COMBINED], COMBINED).view(np.int64)


def bitmap(values: DataFrame) -> DataFrame:
    """(word, bits) of a bitmap that marks the place of each value of a column."""
    return (values.toDF("v").selectExpr(f"(v & {2**BITS - 1}) >> 6 word", "1L << cast(v & 63 as int) bit")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")))


def among(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which hashes a bitmap marks."""
    place = hashes & np.uint64(2**BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents that have one of the ids, and a few others."""
    bits = written(bitmap(ids.select(F.xxhash64("doc_id"))), "bitmaps")  # 2 ** (BITS - 6) rows at most
    return (docs.withColumn("v", F.xxhash64("doc_id")).withColumn("word", F.expr(f"(v & {2**BITS - 1}) >> 6"))
            .join(F.broadcast(bits), "word").filter("(bits >> cast(v & 63 as int)) & 1 = 1").select(docs.columns))


def with_frequent(bits: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """A bitmap with, also, the hashes that more than FREQUENT rows of an array column have."""
    often = (hashes.select(F.explode(hashes.columns[0]).alias("key")).groupBy("key").count()
             .filter(F.col("count") > FREQUENT).select("key"))
    new, bits = written(bitmap(often), "bitmaps").toPandas(), bits.copy()
    bits[new.word] |= new.bits.to_numpy(np.int64).view(np.uint64)
    return bits


def first_keys(sets: DataFrame, frequent: np.ndarray, like: Likeness) -> DataFrame:
    """doc_id, n and the prefix of rare hashes, null where the first hashes have too few."""
    def block(ids, sizes, first):
        out = []
        for i, n, f in zip(ids, sizes, first):
            f = np.array(f, np.int64)
            rare = f[~among(f.view(np.uint64), frequent)][:like.misses(n) + 1]
            out.append((i, n, rare if len(rare) > like.misses(n) else None))
        return list(zip(*out))
    return map_blocks(sets, ["doc_id", "n", "first"], "doc_id long, n long, keys array<long>", lambda: block)


def frequent_hashes(docs: DataFrame, sets: DataFrame, like: Likeness) -> np.ndarray:
    """Frequent hashes, as a bitmap: of all documents' first hashes, then of the
    whole sets of documents whose first hashes are mostly frequent."""
    often = with_frequent(np.zeros(2 ** (BITS - 6), np.uint64), sets.select("first"))
    poor = first_keys(sets, often, like).filter("keys is null").select("doc_id")
    return with_frequent(often, ordered_sets(with_ids(docs, poor), like, "hashes array<long>",
                                             lambda i, s: (s.view(np.int64),)))


def prefix_keys(docs: DataFrame, sets: DataFrame, frequent: np.ndarray, like: Likeness) -> DataFrame:
    """Index keys (key, doc_id, n, rare) of documents, from their first hashes, or
    from the whole text where these hold too few rare ones.

    ``rare`` counts the hashes that alike documents lack if they share no other
    kind of key: all rare ones for combinations, none for single hashes.
    """
    def from_set(doc_id, s):
        often = among(s, frequent)
        rare = s[~often]
        return (doc_id, len(s), len(rare), rare[:like.misses(len(s)) + 1].view(np.int64),
                combinations(s[often], len(s), like) if len(rare) <= like.misses(len(s)) else [])
    short = written(first_keys(sets, frequent, like), "prefixes")
    poor = short.filter("keys is null").select("doc_id")
    long = written(ordered_sets(with_ids(docs, poor), like,
                                "doc_id long, n long, rare long, keys array<long>, combined array<long>", from_set)
                   .join(poor, "doc_id", "left_semi"), "long_prefixes")
    single = short.filter("keys is not null").union(long.select("doc_id", "n", "keys"))
    return single.select(F.explode("keys").alias("key"), "doc_id", "n", F.lit(0).cast("long").alias("rare")).union(
        long.select(F.explode("combined"), "doc_id", "n", "rare"))


def shared(keys: DataFrame) -> DataFrame:
    """Rows of (key, ...) whose key occurs more than once, with its count."""
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1")
    # Written, so that the join can split the rows of a frequent key.
    return keys.join(written(counts, "key_counts"), "key")


def with_both(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs (a, b) with the named columns of both documents."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), *(
            F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs


def may_be_alike(like: Likeness, first_a, n: int, first_b, m: int) -> bool:
    """Whether sets of ``n`` and ``m`` hashes can be alike, from the first ones.

    Up to the place where one of them ends, both are known in full. Alike sets
    differ in at most (100 - percent) / (100 + percent) of their joint size.
    """
    x, y = np.array(first_a, np.int64).view(np.uint64), np.array(first_b, np.int64).view(np.uint64)
    ends = [s[-1] for s, size in ((x, n), (y, m)) if len(s) < size]
    if ends:
        x, y = (s[:np.searchsorted(s, min(ends), "right")] for s in (x, y))
    differ = len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))
    return (100 + like.percent) * differ <= (100 - like.percent) * (n + m)


def alike(pairs: DataFrame, first: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike. Most others are recognised by
    their first hashes (doc_id, n, first); only the rest needs whole texts."""
    likely = written(map_rows(
        with_both(pairs, first, ["n", "first"]), ["a", "b", "a_first", "a_n", "b_first", "b_n"],
        "a long, b long, likely boolean", lambda: lambda a, b, *sides: (a, b, may_be_alike(like, *sides)))
        .filter("likely").select("a", "b"), "likely_pairs")
    named = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = written(ordered_sets(with_ids(docs, named), like, "doc_id long, hashes binary",
                                lambda i, s: (i, s.tobytes())), "whole_sets")

    def compare(a, b, x, y):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        return a, b, 100 * common >= like.percent * (len(x) + len(y) - common)
    return map_rows(with_both(likely, sets, ["hashes"]), ["a", "b", "a_hashes", "b_hashes"],
                    "a long, b long, linked boolean", lambda: compare).filter("linked").select("a", "b")


def leader_pairs(buckets: DataFrame, like: Likeness) -> DataFrame:
    """Each document with the most central one of each of its buckets.

    That is the document whose keys most others have. In a family of copies that
    were edited in different places it is the one nearest to the original, which
    is like all of them even where they aren't like each other.
    """
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("docs"))
    central = written(buckets.join(written(sizes, "bucket_sizes"), "key").groupBy("doc_id").agg(
        F.sum("docs").alias("weight")), "centrality")
    leaders = buckets.join(central, "doc_id").groupBy("key").agg(
        F.max_by(F.struct(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("rare").alias("b_rare")),
                 F.struct("weight", "doc_id")).alias("leader")).select("key", "leader.*")
    return (buckets.join(written(leaders, "leaders"), "key")
            .filter("doc_id != b and " + like.enough("least(n - rare, m - b_rare)", "n", "m"))
            .select(F.col("doc_id").alias("a"), "b").distinct())


def other_pairs(buckets: DataFrame, groups: DataFrame, first: DataFrame, like: Likeness) -> DataFrame:
    """All pairs that may be alike and lie in one bucket, but in different groups.

    One of both is always outside the bucket's largest group. Larger documents
    look up the sizes that can be like them, so that others aren't even met.
    """
    placed = written(buckets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "placed")
    largest = (placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("docs"))
               .groupBy("key").agg(F.max_by("component", F.struct("docs", "component")).alias("largest"),
                                   F.count(F.lit(1)).alias("groups"), F.sum("docs").alias("docs"))
               .filter("groups > 1").selectExpr("key", "largest", f"docs > {FREQUENT} large"))
    still = written(placed.join(written(largest, "largest_groups"), "key")
                    .withColumn("outside", F.expr("component != largest")).drop("largest"), "open_buckets")
    smaller = still.filter(like.enough("n - rare", "n", "n")).select(
        "key", F.col("n").alias("m"), F.col("doc_id").alias("b"), F.col("rare").alias("b_rare"),
        F.col("component").alias("b_component"), F.col("outside").alias("b_outside"), "large")
    sizes = written(smaller.select("key", "m").distinct(), "bucket_doc_sizes")
    larger = written(still.join(sizes, "key").filter("m <= n and " + like.enough("least(n - rare, m)", "n", "m")), "larger")
    # Small buckets do without marks, which would take more room than they spare.
    marked = first.select("doc_id", "marks")
    larger = larger.join(marked, "doc_id").withColumn("marks", F.expr("if(large, marks, null)")).drop("large")
    smaller = (smaller.join(marked.toDF("b", "b_marks"), "b")
               .withColumn("b_marks", F.expr("if(large, b_marks, null)")).drop("large"))
    met = [larger.filter("outside").join(smaller, ["key", "m"]),
           larger.filter("not outside").join(smaller.filter("b_outside"), ["key", "m"])]
    return (met[0].union(met[1]).filter("component != b_component and " + like.enough("m - b_rare", "n", "m"))
            .filter("marks is null or " + like.near("marks", "b_marks", "n", "m"))
            .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct())


def links(buckets: DataFrame, first: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """(id, component) of documents linked through any bucket (key, doc_id, n, rare)."""
    groups = connected(written(alike(leader_pairs(buckets, like), first, docs, like), "links"))
    new = written(alike(other_pairs(buckets, groups, first, like), first, docs, like), "links")
    return groups if new.isEmpty() else connected(groups.toDF("a", "b").union(new))


def near_duplicates(docs: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest id of its group.

    Documents are linked if they share ``percent`` of their n-grams of
    ``shingle`` words.
    """
    like = Likeness(shingle, percent)
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    # The first hashes take nearly as much room as the texts, so only one table keeps them.
    sets = ordered_sets(docs, like, "doc_id long, n long, low long, high long, marks array<long>, first array<long>",
                        lambda i, s: summary(i, s, like)).persist(StorageLevel.DISK_ONLY)
    base = written(sets.select("doc_id", "n", "low", "high"), "shingle_sets")
    filled = base.filter("n > 0 and doc_id is not null")
    # Written, so that the last join can split the copies of one text.
    same = written(filled.groupBy("n", "low", "high").agg(F.min("doc_id").alias("same_as")), "equal_sets")
    one_each = written(sets.filter("n > 0").join(same.select(F.col("same_as").alias("doc_id")), "doc_id", "left_semi")
                       .dropDuplicates(["doc_id"]).select("doc_id", "n", "marks", "first"), "distinct_sets")
    sets.unpersist(blocking=True)
    keys = prefix_keys(docs, one_each, frequent_hashes(docs, one_each, like), like)
    buckets = written(shared(keys).select("key", "doc_id", "n", "rare"), "buckets")
    groups = links(buckets, one_each, docs, like)
    return (base.select("doc_id", "n", "low", "high").join(same, ["n", "low", "high"], "left")
            .join(groups.withColumnRenamed("id", "same_as"), "same_as", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "same_as", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, data_dir))
