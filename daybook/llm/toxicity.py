"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its lower-case words and their starts, hashed into a fixed
number of slots. Scripts without spaces between words, or with vowel signs, give
short runs of characters from every place instead. Besides a weight per term, the machine learns a short vector
per term; the product of two terms' vectors is the weight of their meeting in
one text. So it can tell an insult next to a group's name from either alone,
which a sum of single weights can't. Terms of long texts count less each, so that
the many harmless ones don't outweigh the few that matter.

The model is fitted on a bounded sample of labelled rows in one task and has a
fixed size. Scoring reads whole texts. Null and empty texts get the score of a
text without known terms. Null labels are left out of the fit; without any
labelled row every score is 0.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import map_rows, read_documents, read_labels, share, written

SLOTS = 1 << 20
FACTORS = 4
STARTS = (4, 5, 6, 8)  # besides the whole word, its first so many letters are terms
RUNS = (2, 3, 4)  # characters per term where words aren't set apart
FULL_TERMS = 64  # terms of texts with more than this count less each
CACHED_WORDS = 500_000
CACHED_LETTERS = 20  # longer words are rarely met again
# Indic scripts, Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
JOINED = "\u0900-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"[^\W\d_{JOINED}]+|[{JOINED}]+")
IS_JOINED = re.compile(f"[{JOINED}]")


def word_terms(word: str) -> set[str]:
    """The terms that a word, or a run of a joined script, stands for."""
    if IS_JOINED.match(word):
        return {word[i:i + n] for n in RUNS for i in range(max(len(word) - n + 1, 1))}
    return {word, *(word[:n] for n in STARTS)}


class Terms(dict):
    """Slots of a word's terms, as the bytes of 32-bit integers."""

    def __missing__(self, word: str) -> bytes:
        slots = np.array([zlib.crc32(t.encode()) % SLOTS for t in word_terms(word)], np.int32).tobytes()
        if len(word) <= CACHED_LETTERS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = slots
        return slots

    def of(self, text: str | None) -> np.ndarray:
        """Distinct slots of a text, in order."""
        words = set(WORDS.findall((text or "").lower()))
        return np.unique(np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32))


class FactorizationMachine:
    """Logistic factorization machine over sets of slots."""

    def __init__(self, slots: int = SLOTS, factors: int = FACTORS, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros((slots, 1 + factors), np.float32)
        self.weights[:, 1:] = np.random.default_rng(seed).normal(0, 0.01, (slots, factors))

    def margins(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log odds per text, with the parts that the gradient needs."""
        sizes = np.diff(starts, append=len(ids))
        counts = np.repeat(np.sqrt(FULL_TERMS / np.maximum(sizes, FULL_TERMS)), sizes)[:, None].astype(np.float32)
        rows = self.weights[ids] * counts
        sums = np.add.reduceat(rows, starts, 0)
        squares = np.add.reduceat((rows[:, 1:] ** 2).sum(1), starts)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2, rows, sums, counts

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, passes: int = 8,
            batch: int = 128, rate: float = 0.1, sparsity: float = 1e-3,
            least_texts: int = 3, seed: int = 7) -> None:
        """Adaptive gradient steps on shuffled batches.

        Terms of fewer than ``least_texts`` texts say nothing about others and
        are left out. After each step single weights shrink by ``sparsity``
        times their step size, which keeps them on the terms that matter.
        """
        used, counts = np.unique(np.concatenate(texts), return_counts=True)
        self.weights[used[counts < least_texts]] = 0
        known = np.zeros(len(self.weights), bool)
        known[used[counts >= least_texts]] = known[-1] = True
        # The last slot is in every text, so none is without a term.
        texts = [np.append(t[known[t]], len(known) - 1) for t in texts]
        rng, seen = np.random.default_rng(seed), np.full_like(self.weights, 1e-4)
        positive = min(max(float(labels.mean()), 1e-3), 1 - 1e-3)
        self.bias = float(np.log(positive / (1 - positive)))
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                sizes = np.array([len(texts[i]) for i in some])
                ids, starts = np.concatenate([texts[i] for i in some]), np.cumsum(sizes) - sizes
                margin, rows, sums, counts = self.margins(ids, starts)
                slope = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]
                each = np.repeat(slope, sizes)[:, None] * counts / len(some)
                step = np.concatenate([each, each * (np.repeat(sums[:, 1:], sizes, 0) - rows[:, 1:])], 1)
                slots, where = np.unique(ids, return_inverse=True)
                total = np.stack([np.bincount(where, step[:, k], len(slots))
                                  for k in range(step.shape[1])], 1)
                seen[slots] += total ** 2
                speed = rate / np.sqrt(seen[slots])
                new = self.weights[slots] - speed * total
                new[:, 0] = np.sign(new[:, 0]) * np.maximum(np.abs(new[:, 0]) - speed[:, 0] * sparsity, 0)
                self.weights[slots] = new
        self.weights[~known] = 0

    def score(self, ids: np.ndarray) -> float:
        ids = np.append(ids, SLOTS - 1)
        margin = self.margins(ids, np.array([0]))[0][0]
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_toxicity(labelled: DataFrame, max_rows: int = 20_000) -> FactorizationMachine | None:
    """A machine fitted on up to about ``max_rows`` rows of (doc_id, text, toxic)."""
    rows = labelled.filter("toxic is not null")
    total = rows.count()
    sample = rows.filter(share("doc_id") < max_rows / max(total, 1)) if total > max_rows else rows

    def make():
        terms = Terms()
        return lambda toxic, text: (toxic, terms.of(text))
    # Written, so that the one task of the fit doesn't read the documents too.
    terms = written(map_rows(sample, ["toxic", "text"], "toxic int, slots array<int>", make), "toxicity_terms")

    def fit(batches):
        table = pa.Table.from_batches(batches, pa.schema([("toxic", pa.int32()), ("slots", pa.list_(pa.int32()))]))
        if len(set(labels := table["toxic"].to_pylist())) == 2:
            machine = FactorizationMachine()
            texts = [np.asarray(x.values) for x in table["slots"]]
            machine.fit(texts, np.array(labels, float))
            used = np.unique(np.concatenate(texts + [np.array([SLOTS - 1])]))
            yield pa.RecordBatch.from_pydict({
                "bias": [machine.bias], "slots": [used.astype("<i4").tobytes()],
                "weights": [machine.weights[used].astype("<f4").tobytes()]})

    model = terms.coalesce(1).mapInArrow(fit, "bias double, slots binary, weights binary").first()
    if model is None:
        return None
    machine = FactorizationMachine()
    machine.bias, machine.weights[:] = model.bias, 0
    machine.weights[np.frombuffer(model.slots, "<i4")] = np.frombuffer(
        model.weights, "<f4").reshape(-1, 1 + FACTORS)
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is more likely toxic) per document."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # its size is fixed

    def make():
        terms, model = Terms(), shared.value
        return lambda i, text: (i, model.score(terms.of(text)) if model else 0.0)
    return map_rows(docs, ["doc_id", "text"], "doc_id long, score double", make)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a third of the documents, by a hash of the id,
    is held out from the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir)
    labels = (read_labels(spark, data_dir).filter(~held_out).filter("toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    machine = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
