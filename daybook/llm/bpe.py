"""Byte-level BPE: encodes and decodes whole texts with a public vocabulary.

Each piece of a text starts as a doubly linked list of byte symbols. A
priority queue holds the rank of every adjacent pair that can merge; the
lowest rank, leftmost first, merges next. Entries whose symbols have changed
meanwhile are stale and skipped. Decoding concatenates vocabulary strings.

Null texts count as empty; empty texts have no tokens. Very long pieces take
n log n steps.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.common import map_rows, read_documents

# How byte-level vocabularies split text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairEncoder:
    """Encoder and decoder of one vocabulary, given as the JSON text of its file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        letters, vocab = byte_letters(), data["model"]["vocab"]
        self.strings = {i: bytes(letters[c] for c in s) for s, i in vocab.items()}
        self.bytes = [0] * 256
        for i, s in self.strings.items():
            if len(s) == 1:
                self.bytes[s[0]] = i
        self.merges = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.at_special = self.special and regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.bytes[b] for b in piece]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(*merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:]))
                 if pair in merges]
        queue = [(rank, i, new, a, b) for rank, new, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, new, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # stale
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right >= 0 and (m := merges.get((ids[left], ids[right]))):
                    heapq.heappush(queue, (m[0], left, m[1], ids[left], ids[right]))
        return [x for x in ids if x >= 0]

    def packed(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        for k, part in enumerate(self.at_special.split(text) if self.special else [text]):
            if k % 2:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for piece in self.pieces.findall(part):
                ids = self.known.get(piece)
                if ids is None:
                    if len(self.known) >= CACHED_PIECES:
                        self.known.clear()
                    ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
                    self.known[piece] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(spec: str) -> BytePairEncoder:
    """The encoder of a vocabulary, made once per Python worker."""
    return BytePairEncoder(spec)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """doc_id and text from rows of encode_checked."""
    def make():
        bpe = encoder(spec)
        return lambda doc_id, ids: (doc_id, bpe.decode(np.array(ids or [], "<u4").tobytes()))
    return map_rows(encoded, ["doc_id", "token_ids"], "doc_id long, text string", make)


def encode_checked(docs: DataFrame, spec: str) -> DataFrame:
    """doc_id, token_ids and n_tokens, and whether they decode to the text."""
    def make():
        bpe = encoder(spec)

        def row(doc_id, text):
            packed = bpe.packed(text or "")
            return (doc_id, np.frombuffer(packed, "<u4").astype("i4"), len(packed) // 4,
                    bpe.decode(packed) == (text or ""))
        return row
    return map_rows(docs, ["doc_id", "text"],
                    "doc_id long, token_ids array<int>, n_tokens long, exact boolean", make)


def round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    def make():
        bpe = encoder(spec)

        def row(doc_id, text):
            ids = bpe.packed(text or "")
            return (doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return row
    return map_rows(docs, ["doc_id", "text"],
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes every document; ``vocabulary`` defaults to
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(read_documents(spark, data_dir), read_vocabulary(path))
