"""Removes bytes that an earlier document already has.

A byte goes if a string of LENGTH bytes around it also starts in a document
with a smaller id. The first document with a string keeps it.

1. Strings are grouped into runs that share an anchor (see rolling). Stretches that
   are common in a sample of the texts anchor only strings made of nothing else, so a
   phrase that many documents have amid different text is no anchor.
2. Runs are shuffled once, packed into one row per block of text and range of anchors.
   Of equal runs, those with the same anchor and digest (128 bits), the first document
   keeps its own; in all later ones the whole run goes. That is done within each block
   first, so few copies of a passage that thousands share are shuffled.
3. What remains are the distinct runs of an anchor, which may still share some
   strings. They are dealt to shards by anchor. Runs without a string whose hash
   occurs again in the shard share none. Each shard sorts the suffixes of the other
   runs' bytes by refining ranks: 5, 10, 20, 40, then 50 bytes. Suffixes of equal rank
   share LENGTH bytes. Where an anchor's runs go on in the next shard, its sorted
   strings are carried over and searched by halving.

The sample decides only how work is spread, never what is removed.

Null and empty texts have no bytes. Rows without an id keep their text and don't
count for others. Repeated rows are the same document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import map_blocks, map_rows, read_documents, share, written
from daybook.llm.rolling import among, anchored_runs, covered, scrambled, spread, stretches

LENGTH = 50
K = 16
SHARD_BYTES = 2_000_000
RANGE_BYTES = 4_000_000  # bytes of text per range of anchors
BLOCK_BYTES = 8_000_000  # bytes of text whose runs are packed together
SAMPLE_BYTES = 8_000_000
COMMON = 32  # occurrences in the sample that make a stretch common
BYTE_HASHES = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
SPANS = "doc_id long, start int, length int"
RUN = np.dtype([("anchor", "u8"), ("digest", "u8"), ("doc_id", "i8"), ("start", "i4"), ("length", "i4")])


def packed(runs: np.ndarray) -> bytes:
    """Runs as bytes: first bytes first, as the many equal ones then compress well."""
    return runs.view(np.uint8).reshape(-1, RUN.itemsize).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(RUN.itemsize, -1).T).view(RUN).ravel()


def joined(doc_id: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in order, with those that follow on each other made one."""
    if not len(doc_id):
        return doc_id, start, length
    first = np.flatnonzero(np.r_[True, (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1] + length[:-1])])
    return doc_id[first], start[first], np.add.reduceat(length, first, dtype=length.dtype)


def common_stretches(docs: DataFrame, total: int) -> np.ndarray:
    """Sorted hashes of stretches of K bytes that a sample of about SAMPLE_BYTES has
    COMMON times: SAMPLE_BYTES / COMMON hashes at most, or a little more."""
    sample = docs.filter((share("doc_id") < SAMPLE_BYTES / max(total, 1)) & (F.octet_length("text") < SAMPLE_BYTES // 8))

    def count(batches):
        grams = [stretches(BYTE_HASHES[np.frombuffer(t.encode(), np.uint8)], K)
                 for b in batches for t in b.column(0).to_pylist()]
        found, times = np.unique(np.concatenate(grams or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([found[times >= COMMON].tobytes()])], ["hashes"])
    rows = sample.select("text").repartition(1).mapInArrow(count, "hashes binary").collect()
    return np.frombuffer(b"".join(r.hashes for r in rows), np.uint64)


def first_of_equal(runs: np.ndarray) -> np.ndarray:
    """Marks the runs that no run of a smaller doc_id equals."""
    if not len(runs):
        return np.zeros(0, bool)
    order = np.lexsort((runs["digest"], runs["anchor"]))
    anchor, digest, doc_id = (runs[c][order] for c in ("anchor", "digest", "doc_id"))
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])]
    first = np.minimum.reduceat(doc_id, np.flatnonzero(new))
    marks = np.zeros(len(runs), bool)
    marks[order] = first[np.cumsum(new) - 1] == doc_id
    return marks


def byte_runs(docs: DataFrame, common: np.ndarray, ranges: int) -> DataFrame:
    """Packed runs of strings per block of text and range of anchors (part), and spans
    to remove, as the block has them earlier, packed alike in one row (gone)."""
    def block(ids, texts):
        found, at, size = [], 0, 0
        raw = [(t or "").encode() for t in texts]
        for i, r in enumerate(raw, 1):
            size += len(r)
            if size >= 500_000 or i == len(raw):
                flat = BYTE_HASHES[np.frombuffer(b"".join(raw[at:i]), np.uint8)]
                runs = anchored_runs(flat, np.array(list(map(len, raw[at:i]))), LENGTH, K, common)
                part = np.zeros(len(runs.text), RUN)
                part["doc_id"] = np.array(ids[at:i])[runs.text]
                part["start"], part["length"] = runs.start, runs.length
                part["anchor"], part["digest"] = runs.anchor.view(np.uint64), runs.digest.view(np.uint64)
                found.append(part)
                at, size = i, 0
        runs = np.concatenate(found)
        first = first_of_equal(runs)
        later, runs = runs[~first], runs[first]
        spans = np.zeros(len((merged := joined(later["doc_id"], later["start"], later["length"]))[0]), RUN)
        spans["doc_id"], spans["start"], spans["length"] = merged
        # Anchors are the smallest of many hashes, so only their lower bits are evenly spread.
        part = (runs["anchor"] & np.uint64(2**32 - 1)).astype(np.int64) * ranges >> 32
        order = np.argsort(part, kind="stable")
        parts, begins = np.unique(part[order], return_index=True)
        rows = [packed(r) for r in np.split(runs[order], begins[1:])] if len(parts) else []
        return [[*parts.tolist(), ids[0] % ranges], [*rows, packed(spans)], [*(False for _ in rows), True]]
    return map_blocks(docs.filter("doc_id is not null"), ["doc_id", "text"], "part long, runs binary, gone boolean",
                      lambda: block, block_bytes=BLOCK_BYTES)


def judge_runs(part: pa.Table) -> pa.Table:
    """Of a range of anchors, the spans to remove (without an anchor), and the first of
    equal runs where an anchor has different ones."""
    rows = list(zip(part["runs"].to_pylist(), part["gone"].to_pylist()))
    none = np.zeros(0, RUN)
    gone = np.concatenate([none, *(unpacked(r) for r, g in rows if g)])
    runs = np.concatenate([none, *(unpacked(r) for r, g in rows if not g)])
    del rows
    anchors, of, times = np.unique(runs["anchor"], return_inverse=True, return_counts=True)
    runs, of = runs[times[of] > 1], of[times[of] > 1]
    low, high = np.full(len(anchors), ~np.uint64(0)), np.zeros(len(anchors), np.uint64)
    np.minimum.at(low, of, runs["digest"])
    np.maximum.at(high, of, runs["digest"])
    first = first_of_equal(runs)
    gone, unclear = np.concatenate([gone, runs[~first]]), runs[first & (low != high)[of]]
    both = np.concatenate([gone, unclear])
    return pa.table({
        **{c: pa.array(both[c]) for c in ("doc_id", "start", "length")},
        "anchor": pa.array(both["anchor"].view(np.int64), mask=np.arange(len(both)) < len(gone))})


def pieces(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of each run (doc_id, start, length, anchor)."""
    per_text = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("runs"))

    def block(ids, texts, runs):
        out = [(i, r["start"], r["length"], r["anchor"], raw[r["start"]:r["start"] + r["length"] + LENGTH - 1])
               for i, raw, rs in zip(ids, (t.encode() for t in texts), runs) for r in rs]
        return list(zip(*out))
    return map_blocks(docs.join(per_text, "doc_id"), ["doc_id", "text", "runs"],
                      SPANS + ", anchor long, piece binary", lambda: block)


def ranked(keys: np.ndarray) -> np.ndarray:
    """Rank of each key among the distinct ones.

    Keys are sorted together with their places in one number each, if they fit, which
    is several times faster than sorting places by key.
    """
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 64:
        return np.unique(keys, return_inverse=True)[1].astype(np.uint64)
    both = np.sort(keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64))
    found, ranks = both >> np.uint64(bits), np.zeros(len(keys), np.uint64)
    ranks[both & np.uint64((1 << bits) - 1)] = np.cumsum(np.r_[False, found[1:] != found[:-1]])
    return ranks


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of each suffix by its first LENGTH bytes; equal if those are equal.

    The end of ``data`` counts as zero bytes.
    """
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
    keys, depth = np.zeros(len(data) + LENGTH - 5, np.uint64), 5
    for i in range(5):
        keys = keys << np.uint64(8) | padded[i:i + len(keys)]
    ranks = ranked(keys)
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        ranks = ranked(ranks[:-step] * np.uint64(len(keys) + 1) + ranks[step:])
        depth += step
    return ranks[:len(data)].astype(np.int64)


def with_repeats(data: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Marks the runs, of ``lengths`` strings that start ``at`` places of ``data``, with a
    string that may occur again. Equal strings have equal hashes, so none is missed."""
    hashes = stretches(BYTE_HASHES[data], LENGTH)[at]
    ordered = np.sort(hashes)
    again = among(hashes, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))
    return np.logical_or.reduceat(again, np.cumsum(lengths) - lengths)


def earlier_strings(batches):
    """Strings of pieces, ordered by anchor and doc_id, that an earlier document
    has, as spans."""
    carried_anchor, carried = None, (np.zeros(0, f"V{LENGTH}"), np.zeros(0, np.int64))

    def judge(shard: pa.Table):
        nonlocal carried_anchor, carried
        ids, starts, lengths, anchors = (shard[c].to_numpy() for c in ("doc_id", "start", "length", "anchor"))
        data = np.frombuffer(b"".join(shard["piece"].to_pylist()), np.uint8)
        lengths = lengths.astype(np.int64)
        sizes = lengths + LENGTH - 1
        at, doc = spread(np.cumsum(sizes) - sizes, lengths), np.repeat(ids, lengths)
        gone, some = np.zeros(len(doc), bool), with_repeats(data, at, lengths)
        if some.any():
            among_some, n = np.repeat(some, lengths), sizes[some]
            rank = suffix_ranks(data[np.repeat(some, sizes)])[spread(np.cumsum(n) - n, lengths[some])]
            first = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, rank, doc[among_some])
            gone[among_some] = first[rank] < doc[among_some]
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
        same = np.repeat(anchors == carried_anchor, lengths)
        if same.any() and len(carried[0]):
            mine = np.ascontiguousarray(strings[at[same]]).view(f"S{LENGTH}").ravel()
            place = np.minimum(np.searchsorted(carried[0], mine), len(carried[0]) - 1)
            gone[same] |= (carried[0][place] == mine) & (carried[1][place] < doc[same])
        # Only the last anchor can go on in the next shard.
        last = np.repeat(anchors == anchors[-1], lengths)
        found = np.ascontiguousarray(strings[at[last]]).view(f"S{LENGTH}").ravel()
        holders = doc[last]
        if carried_anchor == anchors[-1]:
            found, holders = np.concatenate([carried[0], found]), np.concatenate([carried[1], holders])
        found, index = np.unique(found, return_index=True)  # the first holder has the smallest id
        carried_anchor, carried = anchors[-1], (found, holders[index])
        where = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(doc))
        spans = joined(doc[gone], where[gone].astype(np.int32), np.ones(int(gone.sum()), np.int32))
        return pa.RecordBatch.from_arrays(list(map(pa.array, spans)), ["doc_id", "start", "length"])

    held, size = [], 0
    for b in batches:
        for start in range(0, b.num_rows, 10_000):
            held.append(part := b.slice(start, 10_000))
            size += part.nbytes
            if size >= SHARD_BYTES:
                yield judge(pa.Table.from_batches(held))
                held, size = [], 0
    if sum(h.num_rows for h in held):
        yield judge(pa.Table.from_batches(held))


def earlier_spans(docs: DataFrame) -> DataFrame:
    """doc_id with starts and lengths of its runs of strings to remove."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    runs = byte_runs(docs, common_stretches(docs, total), 1 + total // RANGE_BYTES)
    judged = written(runs.groupBy("part").applyInArrow(judge_runs, SPANS + ", anchor long"), "byte_runs")
    shards = (pieces(docs.select("doc_id", "text"), judged.filter("anchor is not null"))
              .repartition("anchor").sortWithinPartitions("anchor", "doc_id"))
    found = written(shards.mapInArrow(earlier_strings, SPANS), "earlier_strings")
    return (judged.filter("anchor is null").drop("anchor").union(found).groupBy("doc_id")
            .agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths")))


def byte_report(docs: DataFrame) -> DataFrame:
    """Byte counts and the digest of the bytes that stay, per document."""
    def row(doc_id, text, starts, lengths):
        raw = np.frombuffer((text or "").encode(), np.uint8)
        gone = covered(len(raw), np.array(starts or [], np.int64),
                       np.array(lengths or [], np.int64) + LENGTH - 1)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return doc_id, len(raw), int(gone.sum()), spans, hashlib.sha256(raw[~gone].tobytes()).hexdigest()
    spans = written(earlier_spans(docs), "byte_spans")
    return map_rows(docs.select("doc_id", "text").join(spans, "doc_id", "left"),
                    ["doc_id", "text", "starts", "lengths"],
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", lambda: row)


def document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes from every document the long strings that earlier ones have."""
    return byte_report(read_documents(spark, data_dir))
