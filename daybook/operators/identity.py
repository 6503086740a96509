"""Connected components, and people grouped by the device titles they share.

Links are replaced by stars, over and over: every node points its larger
neighbours, then its smaller ones, at the smallest node it knows. The stars
stop changing once each node points at the smallest node of its component.
Distances shrink by a constant factor each time, so long chains take few more
passes than short ones. Each pass is checkpointed to the shared checkpoint
folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_FILE = 100_000


def connected(links: DataFrame) -> DataFrame:
    """Links (a, b) between ids -> (id, component) of every id but the smallest
    of each component, which is the component's name."""
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct()
    last = None
    while True:
        both = edges.union(edges.select("component", "id"))
        low = both.groupBy("id").agg(F.least(F.min("component"), F.first("id")).alias("low"))
        larger = (both.join(low, "id").where("component > id")
                  .select(F.col("component").alias("id"), F.col("low").alias("component")).distinct())
        low = larger.groupBy("id").agg(F.min("component").alias("low"))
        smaller = (larger.join(low, "id").where("component != low")
                   .select(F.col("component").alias("id"), "low"))
        edges = smaller.union(low).distinct().toDF("id", "component")
        if last:  # few links in few files, however many partitions a shuffle has
            edges = edges.coalesce(1 + last[0] // LINKS_PER_FILE)
        edges = edges.checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "component"))).first()
        if state == last:
            return edges
        last = state


def components(edges: DataFrame) -> DataFrame:
    """(person_id, title) edges -> (person_id, group_id, group_size), where
    group_id is the smallest person_id of the component."""
    edges = edges.select("person_id", "title").distinct()
    first = edges.groupBy("title").agg(F.min("person_id").alias("a"))
    groups = connected(edges.join(first, "title").select("a", F.col("person_id").alias("b")))
    labels = (edges.select("person_id").distinct()
              .join(groups.withColumnRenamed("id", "person_id"), "person_id", "left")
              .select("person_id", F.coalesce("component", "person_id").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("person_id", "group_id", "group_size")
