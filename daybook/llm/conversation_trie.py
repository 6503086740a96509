"""The trie of what conversations have in common from their first turn on.

Every distinct sequence of first turns is a node. Its id is the XOR of a 128-bit
hash of each turn with its depth, so a node's parent follows from its own last turn.

Totals over subtrees are rolled up by bands of BAND depths:

1. each node adds its values to its ancestors within its band, itself included;
2. the tops of bands now stand for their bands. They form a trie that is BAND times
   lower, and are completed in the same way, by bands of bands;
3. each completed top adds its total to the ancestors in the band above.

So a node goes to 2 * BAND ancestors at most per step, and depth d takes
log(d) / log(BAND) steps. Conversations of any length spread over many tasks.

Turns are taken by number, those without one first, then by role and text. A missing
role or text is empty. Rows without a conv_id are left out. Repeated rows are turns of
their own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import written
from daybook.llm.running import running

BAND = 8
LISTED = 4096  # ids that are joined to one text before hashing
MOST_SHARED = 5
TOTALS = ["n_leaves", "saved_tokens"]
NODE = "named_struct('a', a_so_far, 'b', b_so_far)"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place from 1, characters of the text, and a 128-bit hash (x, y) of role and text."""
    filled = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    hashed = filled.select("*", F.char_length("text").cast("long").alias("chars"), F.xxhash64("role", "text").alias("x"),
                           F.xxhash64(F.lit(1), "text", "role").alias("y"))
    return running(hashed, "conv_id", ["turn", "role", "text"], ["chars", "x", "y"])


def share_openings(turns: DataFrame, per: int = 100) -> DataFrame:
    """Numbered turns where each conversation opens like the first of its ``per`` neighbours.

    Conversation c takes the first h turns of c - c % per, and goes on after its own
    first h turns. h is 0 to MOST_SHARED, by the crc32 of c. This makes the shared
    openings that templates and branched chats have. Each conversation also has a row
    without a place, as some end up without turns.
    """
    turns = written(turns, "turns")
    h = F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)
    opened = turns.filter(f"place <= {MOST_SHARED} and conv_id % {per} = 0").withColumnRenamed("conv_id", "opening")
    known = opened.groupBy("opening").agg(F.max("place").alias("known"))
    convs = turns.select("conv_id").distinct().select(
        "conv_id", h.alias("h"), (F.col("conv_id") - F.col("conv_id") % per).alias("opening"))
    convs = written(convs.join(known, "opening", "left").withColumn(
        "known", F.least("h", F.coalesce("known", F.lit(0)))), "openings")
    columns = ["conv_id", "place", "chars", "x", "y"]
    taken = convs.join(opened, "opening").filter("place <= h")
    own = turns.join(convs, "conv_id").filter("place > h").withColumn("place", F.expr("place - h + known"))
    each = convs.selectExpr("conv_id", *(f"cast(null as bigint) {c}" for c in columns[1:]))
    return taken.select(columns).union(own.select(columns)).union(each)


def paths(turns: DataFrame) -> DataFrame:
    """conv_id, depth, node, parent and chars of each node on the way of each conversation."""
    turns = written(turns, "turns")
    placed = turns.filter("place is not null").select(
        "conv_id", F.col("place").alias("depth"), "chars", F.xxhash64("place", "x", "y").alias("a"),
        F.xxhash64("y", "x", "place").alias("b"))
    steps = running(placed, "conv_id", ["depth"], ["depth", "chars", "a", "b"], ("a", "b"))
    root = turns.select("conv_id").distinct().selectExpr(
        "conv_id", "0L depth", "0L chars", "named_struct('a', 0L, 'b', 0L) node", "cast(null as struct<a: bigint, b: bigint>) parent")
    return written(root.unionByName(steps.selectExpr(
        "conv_id", "depth", "chars", f"{NODE} node", "named_struct('a', a_so_far ^ a, 'b', b_so_far ^ b) parent")), "paths")


def add_to_ancestors(nodes: DataFrame, way: DataFrame, first: str, last: str, step: int) -> DataFrame:
    """TOTALS per ancestor of ``nodes`` at the depths first, first + step ... last (SQL)."""
    depths = f"sequence({first}, {last}, {step}L)"
    by_place = nodes.select("conv_id", F.explode(F.expr(depths)).alias("depth"), *TOTALS).groupBy(
        "conv_id", "depth").agg(*(F.sum(c).alias(c) for c in TOTALS))
    places = way.filter(f"depth % {step} = 0").select("conv_id", "depth", "node")
    return by_place.join(places, ["conv_id", "depth"]).groupBy("node").agg(*(F.sum(c).alias(c) for c in TOTALS))


def subtree_totals(nodes: DataFrame, way: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """node and TOTALS over its subtree. ``nodes`` (node, conv_id, depth, TOTALS) lie ``step`` depths apart."""
    band = step * BAND
    within = add_to_ancestors(nodes, way, f"depth - depth % {band}", "depth", step)
    if deepest < band:
        return within
    within = written(nodes.drop(*TOTALS).join(within, "node"), "band_totals")
    tops = within.filter(f"depth % {band} = 0")
    done = written(tops.drop(*TOTALS).join(subtree_totals(tops, way, deepest, band), "node"), "band_tops")
    from_below = add_to_ancestors(done.filter("depth > 0"), way, f"depth - {band - step}", f"depth - {step}", step)
    others = within.filter(f"depth % {band} > 0").select("node", *TOTALS)
    return done.select("node", *TOTALS).union(
        others.union(from_below).groupBy("node").agg(*(F.sum(c).alias(c) for c in TOTALS)))


def list_hashes(members: DataFrame) -> DataFrame:
    """SHA-256 per node of its conv_ids in ascending order, joined by commas.

    Up to LISTED ids are joined at a time. A node's texts then pass through one
    task in order, which holds one of them at a time.
    """
    members = members.select("conv_id", "node.a", "node.b")
    placed = running(members, "a", ["b", "conv_id"], ["b", "conv_id"])
    # Places count through all nodes with the same first half of the id, which does no harm.
    texts = placed.groupBy("a", "b", F.expr(f"place div {LISTED}").alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    schema = "a long, b long, ends_sha256 string"

    def digest(batches):
        node, sha = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    sha.update(b"," + ids.encode())
                else:
                    if node:
                        out.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["a", "b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, sha.hexdigest())], ["a", "b", "ends_sha256"])

    hashed = texts.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids").mapInArrow(digest, schema)
    return hashed.selectExpr("named_struct('a', a, 'b', b) node", "ends_sha256")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of numbered turns (conv_id, place, chars, x, y).

    conv_id (its smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves, saved_tokens (characters that members after the first repeat, over the
    subtree) and ends_sha256 (hash of the conversations that end here).
    """
    way = paths(turns)
    nodes = written(way.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n_convs")), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie")
    values = nodes.selectExpr("node", "conv_id", "depth", "if(n_children = 0, 1L, 0L) n_leaves",
                              "(n_convs - 1) * chars saved_tokens")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(values, way, deepest)
    ends = list_hashes(way.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    # Written, so that the join can split the children of one parent.
    parents = written(nodes.filter("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parents")
    full = written(nodes.join(totals, "node").join(ends, "node", "left"), "totals")
    return full.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix trie of all conversations, which open like their neighbours."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return prefix_trie(share_openings(numbered_turns(turns)))
