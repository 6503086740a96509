"""Mixes documents to target weights of domains that are known only in part.

A classifier learns domains from labelled documents and gives every document
its domain probabilities. Rates of repetition, never negative, are then fitted
by projected-gradient least squares, so that the expected tokens of each
domain meet their targets. Rates start at 1, and each step moves a rate by its
document's own probabilities, so documents change no more than needed. Steps are
scaled by how strongly all domains respond to them, so rare domains meet their
targets as soon as large ones.

Only a few numbers per domain pass through the driver. Null and empty texts
have no tokens and keep rate 1. If no document has a domain, all rates are 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import map_rows, read_documents, read_labels, share, written

PAIR_SLOTS = 512  # hashed pairs of neighbouring bytes


def byte_pairs(raw: bytes) -> np.ndarray:
    """Shares of hashed byte pairs in a text, as square roots."""
    b = np.frombuffer(raw, np.uint8).astype(np.uint16)
    counts = np.bincount((b[:-1] * np.uint16(31) + b[1:]) % PAIR_SLOTS, minlength=PAIR_SLOTS)
    return np.sqrt(counts / max(len(b) - 1, 1))


def fit_domains(labelled: DataFrame, max_rows: int = 4_000,
                min_rows: int = 50) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Domain names, weights and offsets of a softmax classifier, fitted on up
    to about ``max_rows`` rows of (doc_id, text, domain), and on ``min_rows`` more
    of each domain that is too rare to have as many among them."""
    rows = labelled.filter("domain is not null and text is not null and doc_id is not null")
    sizes = {r.domain: r.n for r in rows.groupBy("domain").agg(
        F.count_distinct("doc_id").alias("n")).collect()}  # a row per domain
    names = sorted(sizes)
    if len(names) < 2:
        return names, np.zeros((len(names), PAIR_SLOTS)), np.zeros(len(names))
    parts = [min(1.0, max(max_rows / sum(sizes.values()), min_rows / sizes[n])) for n in names]
    number = F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1
    sample = (rows.withColumn("label", number.cast("int"))
              .filter(share("doc_id") < F.get(F.array(*map(F.lit, parts)), F.col("label")))
              .dropDuplicates(["doc_id", "label"]))
    pairs = map_rows(sample.select(F.col("label").cast("double"), "text"), ["label", "text"],
                     "label double, pairs array<double>",
                     lambda: lambda label, text: (label, byte_pairs(text.encode())))
    table = written(pairs, "domain_sample").select("label", array_to_vector("pairs").alias("features"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40).fit(table)
    # Rare domains are more frequent in the sample than in the corpus; offsets undo that.
    return names, model.coefficientMatrix.toArray(), model.interceptVector.toArray() - np.log(parts)


def domain_shares(docs: DataFrame, classifier: tuple) -> DataFrame:
    """doc_id, n_tokens (words) and domain probabilities of every document."""
    _, weights, offsets = classifier

    def make():
        def row(doc_id, text):
            raw = (text or "").encode()
            odds = weights @ byte_pairs(raw) + offsets
            odds = np.exp(odds - odds.max()) if len(odds) else odds
            return doc_id, len(raw.split()), odds / odds.sum() if len(odds) else odds
        return row
    return map_rows(docs, ["doc_id", "text"], "doc_id long, n_tokens long, shares array<double>", make)


def rates_of(shares: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the given gradient steps, kept at 0 or more after each."""
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.maximum(rates - shares @ step, 0)
    return rates


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), width)


def expected_tokens(shares: DataFrame, steps: list[np.ndarray], width: int) -> np.ndarray:
    """Expected tokens per domain at the rates after ``steps``."""
    def totals(batches):
        total = np.zeros(width)
        for b in batches:
            p = matrix(b.column("shares"), width)
            total += (rates_of(p, steps) * b.column("n_tokens").to_numpy()) @ p
        yield pa.RecordBatch.from_pydict({"domain": range(width), "tokens": total},
                                         pa.schema([("domain", pa.int32()), ("tokens", pa.float64())]))
    found = (shares.select("n_tokens", "shares").mapInArrow(totals, "domain int, tokens double")
             .groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect())
    out = np.zeros(width)
    for r in found:
        out[r.domain] = r.tokens
    return out


def responses(shares: DataFrame, width: int) -> np.ndarray:
    """How many tokens each domain gains per unit of a step in each domain."""
    def totals(batches):
        total = np.zeros((width, width))
        for b in batches:
            p = matrix(b.column("shares"), width)
            total += (p * b.column("n_tokens").to_numpy()[:, None]).T @ p
        yield pa.RecordBatch.from_pydict({"cell": range(width * width), "tokens": total.ravel()},
                                         pa.schema([("cell", pa.int32()), ("tokens", pa.float64())]))
    found = (shares.select("n_tokens", "shares").mapInArrow(totals, "cell int, tokens double")
             .groupBy("cell").agg(F.sum("tokens").alias("tokens")).collect())
    out = np.zeros(width * width)
    for r in found:
        out[r.cell] = r.tokens
    return out.reshape(width, width)


def fit_rates(shares: DataFrame, targets: np.ndarray, tolerance: float = 0.002) -> list[np.ndarray]:
    """Gradient steps after which expected tokens meet ``targets``, or come as
    near as rates of 0 or more allow.

    The error is the sum of the domains' squared misses, weighted by the inverse
    of their responses. With these weights a full step never raises it, so the
    fit ends when all targets are met or the error no longer falls.
    """
    response = responses(shares, len(targets))
    size = np.sqrt(np.maximum(np.diag(response), 1e-9))
    weights = np.linalg.pinv(response / np.outer(size, size), rcond=1e-10, hermitian=True) / np.outer(size, size)
    steps: list[np.ndarray] = []
    last = np.inf
    while True:
        miss = expected_tokens(shares, steps, len(targets)) - targets
        error = float(miss @ weights @ miss)
        if np.abs(miss / np.maximum(targets, 1.0)).max() < tolerance or error >= last * (1 - 1e-4):
            return steps
        last = error
        steps.append(weights @ miss)


def even_targets(totals: np.ndarray, names: list[str], evenness: float = 0.3, growth: float = 1.1,
                 reduced: dict[str, float] | None = None) -> np.ndarray:
    """Targets that raise small domains more than large ones.

    The largest domain grows by ``growth``, others by that times the power
    ``evenness`` of how much smaller they are. ``reduced`` names domains that
    keep the given share of their tokens instead.
    """
    reduced = reduced or {}
    kept = np.array([n not in reduced for n in names], bool)
    most = totals[kept].max() if kept.any() else 1.0
    grown = totals * growth * (most / np.maximum(totals, 1.0)) ** evenness
    return np.where(kept, grown, totals * np.array([reduced.get(n, 1.0) for n in names]))


def mix(docs: DataFrame, labelled: DataFrame, reduced: dict[str, float] | None = None) -> DataFrame:
    """doc_id, n_tokens, shares, rate and copies per document.

    ``copies`` is the rate rounded up or down by a hash of the id, so that its
    expected value is the rate.
    """
    classifier = fit_domains(labelled)
    names = classifier[0]
    shares = written(domain_shares(docs, classifier), "domain_shares")
    steps = []
    if names:
        totals = expected_tokens(shares, [], len(names))
        steps = fit_rates(shares, even_targets(totals, names, reduced=reduced))

    def add_rate(batches):
        for b in batches:
            rates = rates_of(matrix(b.column("shares"), len(names)), steps)
            rates[b.column("n_tokens").to_numpy() == 0] = 1.0
            yield b.append_column("rate", pa.array(rates))
    rated = shares.mapInArrow(add_rate, "doc_id long, n_tokens long, shares array<double>, rate double")
    return rated.withColumn("copies", F.floor(F.col("rate") + F.coalesce(share("doc_id"), F.lit(0.0))))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Domains of labelled documents: the language of good ones, and one domain
    ``low`` for those of low quality."""
    quality = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    return docs.select("doc_id", "text", "lang").join(quality, "doc_id").select(
        "doc_id", "text", F.when(F.col("good") == 0, "low").otherwise(F.col("lang")).alias("domain"))


def mix_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Languages brought nearer to each other, low quality cut to a half."""
    return mix(docs, labelled_domains(docs, labels), reduced={"low": 0.5})


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain shares, rate and copies of every document."""
    return mix_documents(read_documents(spark, data_dir), read_labels(spark, data_dir))
