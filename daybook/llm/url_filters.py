"""URL filters with dated lists, judged as of the time of each fetch.

List entries say that a host, or a host with the start of a path, was put on
or taken off a list at some time. Entries of one pattern and list become
intervals of validity. A capture is blocked if an interval of any of its
patterns holds its fetch time: its host, every parent domain, and each of
these with every start of its path.

Captures first meet the listed hosts, which say how many path steps their
entries have. Only starts of these lengths are then looked up, so a long URL
makes no more patterns than its hosts have lengths of entries.

Entries of the same time for one pattern and list count as one, and ``add``
wins. Captures without a URL or a time match nothing and are not blocked.
Repeated captures are judged one by one. Hosts have up to 253 characters, as in
the domain name system; longer ones are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.common import written

LONGEST_HOST = 253

def intervals(entries: DataFrame) -> DataFrame:
    """list_name, pattern, valid_from and valid_to (null: still valid) from
    entries (list_name, pattern, action ``add`` or ``remove``, listed_at)."""
    at = (entries.filter("pattern is not null and listed_at is not null")
          .groupBy("list_name", F.lower("pattern").alias("pattern"), "listed_at")
          .agg(F.max(F.col("action") == "add").alias("on")))
    order = Window.partitionBy("list_name", "pattern").orderBy("listed_at")
    return (at.withColumn("valid_to", F.lead("listed_at").over(order))
            .filter("on").select("list_name", "pattern", F.col("listed_at").alias("valid_from"), "valid_to"))


def place(url: Column) -> tuple[Column, Column]:
    """Host and path steps of a URL or pattern, without scheme, port and query."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/@?#]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, "^([^/]*)", 1), r"(:\d*)?$|\.$", "")
    return host, F.filter(F.split(bare, "/"), lambda s, i: (i > 0) & (s != ""))


def parents(host: Column) -> Column:
    """The host and its parent domains."""
    # Longer hosts are cut to their last LONGEST_HOST characters and the label these begin in is dropped.
    end = F.when(F.length(host) <= LONGEST_HOST, host).otherwise(
        F.regexp_replace(F.substring(host, -LONGEST_HOST - 1, LONGEST_HOST + 1), r"^[^.]*\.?", ""))
    labels = F.split(end, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))


def start_of(steps: Column, n: Column) -> Column:
    return F.array_join(F.slice(steps, F.lit(1), n), "/")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """capture_id, blocked, and the lists and patterns that block each capture
    of (capture_id, url, fetched_at)."""
    captures = captures.select("capture_id", "url", "fetched_at")
    host, steps = place(F.col("pattern"))
    # Written before the joins, so that Spark can split the captures of a frequent host.
    listed = written(intervals(entries).select("*", host.alias("host"), steps.alias("steps")).select(
        "list_name", "pattern", "valid_from", "valid_to", "host", F.size("steps").alias("n_steps"),
        F.array_join("steps", "/").alias("path")), "listed_patterns")
    hosts = written(listed.groupBy("host").agg(F.collect_set("n_steps").alias("lengths")), "listed_hosts")
    host, steps = place(F.col("url"))
    asked = (captures.filter("url is not null and fetched_at is not null").distinct()
             .select("*", steps.alias("steps"), F.explode(parents(host)).alias("host"))
             .join(hosts, "host")
             .select("*", F.explode(F.filter("lengths", lambda n: n <= F.size("steps"))).alias("n_steps"))
             .withColumn("path", start_of(F.col("steps"), F.col("n_steps"))))
    hits = (asked.select("capture_id", "url", "fetched_at", "host", "n_steps", "path")
            .join(listed, ["host", "n_steps", "path"])
            .filter("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
            .groupBy(F.col("capture_id").alias("hit_id"), F.col("url").alias("hit_url"),
                     F.col("fetched_at").alias("hit_at"))
            .agg(F.sort_array(F.collect_set("list_name")).alias("lists"),
                 F.sort_array(F.collect_set("pattern")).alias("patterns")))
    none = F.array().cast("array<string>")
    same = F.col("capture_id").eqNullSafe(F.col("hit_id")) & F.expr("url = hit_url and fetched_at = hit_at")
    return captures.join(hits, same, "left").select(
        "capture_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", none).alias("lists"), F.coalesce("patterns", none).alias("patterns"))
