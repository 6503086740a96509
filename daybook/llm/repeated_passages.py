"""Removes long passages that occur more than once, in one document or several.

Every window of WINDOW words is an edge of a De Bruijn graph, and a document
is a walk along edges. Successive windows that share an anchor, their k-mer
with the smallest hash, are one path. Paths are compacted by joins:

1. Paths are grouped by anchor. If an anchor occurs once, none of its windows
   repeats. If it occurs more often, always within the same path, the path has
   no branch, and all its windows repeat: one row stands for them.
2. Only paths of the other, branching anchors are opened into windows, and
   each window hash is counted.
3. The coordinates of repeated windows go back to their documents, where the
   words they cover are removed.

Null and empty texts have no words. Documents need unique ids: rows without an
id keep their text and don't count as places where a passage occurs. Repeated
rows are copies of each other.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import map_blocks, map_rows, read_documents, written
from daybook.llm.rolling import WordHashes, anchored_runs, covered, spread, stretches

WINDOW = 35
K = 16
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def paths(docs: DataFrame) -> DataFrame:
    """doc_id, start, length, anchor and digest of every path."""
    def make():
        hashes = WordHashes()

        def block(ids, texts):
            flat, sizes = hashes.flat(texts)
            runs = anchored_runs(flat, sizes, WINDOW, K)
            return [[ids[i] for i in runs.text.tolist()], *runs[1:]]
        return block
    return map_blocks(docs.filter("doc_id is not null"), ["doc_id", "text"],
                      "doc_id long, start int, length int, anchor long, digest long", make)


def open_windows(docs: DataFrame, branching: DataFrame) -> DataFrame:
    """doc_id, start and hash of every window of the branching paths."""
    per_text = branching.groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                               F.collect_list("length").alias("lengths"))

    def make():
        hashes = WordHashes()

        def block(ids, texts, starts, lengths):
            flat, sizes = hashes.flat(texts)
            windows, begins = stretches(flat, WINDOW), np.cumsum(sizes) - sizes
            at = [spread(np.array(s), np.array(n)) for s, n in zip(starts, lengths)]
            where = np.concatenate([a + b for a, b in zip(at, begins)])
            return [np.repeat(np.array(ids), list(map(len, at))), np.concatenate(at),
                    windows[where].view(np.int64)]
        return block
    return map_blocks(docs.select("doc_id", "text").join(per_text, "doc_id"),
                      ["doc_id", "text", "starts", "lengths"], "doc_id long, start int, hash long", make)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id with starts and lengths of its runs of repeated windows."""
    found = written(paths(docs), "passage_paths")
    # Written before the joins, so that Spark can split a frequent anchor's rows.
    anchors = (found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"),
                                           F.max("digest").alias("high"))
               .filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches")))
    again = written(found.select("doc_id", "start", "length", "anchor")
                    .join(written(anchors, "anchors"), "anchor")
                    .drop("anchor"), "repeated_anchors")
    windows = written(open_windows(docs, again.filter("branches")), "open_windows")
    twice = written(windows.groupBy("hash").count().filter("count > 1").select("hash"), "twice")
    hits = windows.join(twice, "hash").select("doc_id", "start", F.lit(1).alias("length"))
    return (again.filter("not branches").select("doc_id", "start", "length").union(hits)
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                   F.collect_list("length").alias("lengths")))


def removed_words(n_words: int, starts: list[int] | None, lengths: list[int] | None) -> np.ndarray:
    """Marks the words that repeated windows cover."""
    return covered(n_words, np.array(starts or [], np.int64),
                   np.array(lengths or [], np.int64) + WINDOW - 1)


def cut_text(text: str | None, starts: list[int] | None, lengths: list[int] | None) -> str | None:
    """The text without its repeated words and the white space after them."""
    if not text or not starts:
        return text
    at = [m.start() for m in WORD.finditer(text)]
    gone = removed_words(len(at), starts, lengths)
    ends = at[1:] + [len(text)]
    return text[:at[0]] + "".join(text[a:b] for a, b, g in zip(at, ends, gone) if not g)


def with_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text and the document's repeated windows, null where none."""
    repeats = written(repeated_windows(docs.select("doc_id", "text")), "repeated_windows")
    return docs.join(repeats, "doc_id", "left")


def cut_documents(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, without repeated passages."""
    # Otherwise a filter on the new text would cut each text a second time, in more Python processes.
    cut = F.udf(cut_text, "string", useArrow=True).asNondeterministic()
    return with_repeats(docs).withColumn("text", cut("text", "starts", "lengths")).select(docs.columns)


def passage_report(docs: DataFrame) -> DataFrame:
    """Word counts and the digest of the words that stay, per document."""
    def row(doc_id, text, starts, lengths):
        words = (text or "").encode().split()
        gone = removed_words(len(words), starts, lengths)
        kept = [w for w, g in zip(words, gone.tolist()) if not g] if starts else words
        return doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()
    return map_rows(with_repeats(docs.select("doc_id", "text")), ["doc_id", "text", "starts", "lengths"],
                    "doc_id long, n_words long, n_removed long, kept_sha256 string", lambda: row)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes every passage of WINDOW words or more that occurs elsewhere."""
    return passage_report(read_documents(spark, data_dir))
