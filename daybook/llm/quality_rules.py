"""Quality rules whose cutoffs are certified on labelled documents.

Each text gets plain counts (words, symbols, repeated lines and word runs).
Two fixed rules reject very short and very repetitive texts. One more rule per
stratum looks at several rates at once: it rejects a text if any rate is more
than so many times its usual height. How many times is certified on labelled
documents, so that at most a set share of good ones is rejected:

- A fifth of the labelled documents, of all strata together, tells the usual
  height of each rate. The others are the holdout.
- For each stratum the joint cutoffs are tested in a fixed order, from the one
  that rejects least, by the exact binomial bound. Testing stops at the first
  that fails, so the order itself needs no correction.
- The allowed error is split over the strata (Bonferroni).
- Of the certified cutoffs the one with the best balance of bad against good
  documents rejected is taken. A stratum without one has only the fixed rules.
  With four strata about 220 good documents in the holdout are enough.

Null and empty texts have no words, so they fail the word minimum. A null
stratum is a stratum of its own. Rows are judged one by one, so repeated rows
get equal results.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import map_rows, read_documents, read_labels, share, written

SPACES = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_marks"]
# Rates that the certified rule looks at: high values are bad.
RATES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(word_chars, 1)",
}
LEVELS = 200  # joint cutoffs tested per stratum
LOWEST, STEP = 0.1, 1.05  # level b stands for LOWEST * STEP ** b times the usual height
LEAST_USUAL = 0.01  # rates below this are never unusual by themselves


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside a run of ``width`` words that occurs twice or more."""
    if len(words) <= width:
        return 0
    ids: dict = defaultdict()
    ids.default_factory = ids.__len__
    single = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    runs = single
    for i in range(1, width):
        # Renumbering keeps the product below 2 ** 63 for any text length.
        if i > 1 and len(ids) > 2_000_000:
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs[:-1] * len(ids) + single[i:]
    order = np.argsort(runs)
    same = np.diff(runs[order]) == 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i:i + len(runs)] |= twice
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """COUNTS of one text; words are runs without ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    seen, lines, dup = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            lines += 1
            dup += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, SPACES)),
            len(raw) - len(raw.translate(None, SYMBOLS)), dup, repeated_words(words), lines,
            len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            raw.count(b"!") + raw.count(b"?"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p)."""
    i = np.arange(k + 1)
    log_fact = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    terms = (log_fact[n] - log_fact[i] - log_fact[n - i]
             + i * math.log(p) + (n - i) * math.log1p(-p))
    return float(min(1.0, np.exp(terms).sum()))


def certified_level(good: np.ndarray, bad: np.ndarray, max_rate: float,
                    error: float) -> int | None:
    """The highest level to keep, from counts of good and bad documents per level.

    Rejecting levels above ``b`` is certified if, were the true share of false
    rejections ``max_rate``, so few would be seen with probability ``error``
    at most. That is the exact (Clopper-Pearson) upper bound as a test.
    """
    total, best, kept = int(good.sum()), 0, None
    wrong = hits = 0
    for b in range(len(good) - 1, 0, -1):
        wrong += int(good[b])
        hits += int(bad[b])
        if total == 0 or binomial_tail(wrong, total, max_rate) > error:
            break
        # One good document lost counts as much as ten bad ones kept.
        if (gain := hits - 10 * wrong) > best:
            best, kept = gain, b - 1
    return kept


def usual_heights(labelled: DataFrame) -> dict[str, float]:
    """The height that one in a hundred good documents exceeds, for each rate."""
    row = labelled.filter("quality = 1").agg(*(
        F.percentile_approx(F.expr(rate), 0.99).alias(rule) for rule, rate in RATES.items())).first()
    return {rule: max(row[rule] or 0.0, LEAST_USUAL) for rule in RATES}


def levels(usual: dict[str, float]) -> dict[str, Column]:
    """For each rule, how far the rate is above its usual height: 0 to LEVELS."""
    def level(rule: str) -> Column:
        times = F.expr(RATES[rule]) / usual[rule] / LOWEST
        steps = F.ceil(F.log(F.greatest(times, F.lit(1.0))) / math.log(STEP))
        return F.least(steps, F.lit(LEVELS)).cast("int")
    return {rule: level(rule) for rule in RATES}


def certified_levels(holdout: DataFrame, strata: int, max_false_rejection: float,
                     error: float) -> DataFrame:
    """One row per stratum that has a certified level, from (stratum, level, quality)."""
    binned = holdout.groupBy("stratum", "level").agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))

    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = (rows.groupby("level")[c].sum().reindex(range(LEVELS + 1), fill_value=0).to_numpy()
                     for c in ("good", "bad"))
        kept = certified_level(good, bad, max_false_rejection, error / strata)
        return rows[["stratum"]].iloc[:1].assign(highest=kept)

    return (binned.groupBy("stratum").applyInPandas(pick, "stratum string, highest int")
            .filter("highest is not null"))


def quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                  max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts and verdict per document.

    ``labels`` (doc_id, quality) marks good documents with 1. With
    probability 1 - ``error``, the certified rule rejects at most
    ``max_false_rejection`` of the good documents of every stratum.
    Returns doc_id, the counts, base_failed, kept and the rates that failed.
    """
    counts = map_rows(docs.select("doc_id", "text", F.col(stratum).cast("string").alias("stratum")),
                      ["doc_id", "stratum", "text"],
                      "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS),
                      lambda: lambda i, s, text: (i, s, *text_counts(text)))
    counts = written(counts.withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")),
        "quality_rules")
    quality = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # A document whose row is repeated is one trial, not several.
    labelled = written(counts.filter("not base_failed").join(quality, "doc_id").dropDuplicates(["doc_id"]),
                       "labelled_counts")
    above = levels(usual_heights(labelled.filter(share("doc_id") < 0.2)))
    strata = labelled.select("stratum").distinct().count()
    highest = certified_levels(
        labelled.filter(share("doc_id") >= 0.2).select("stratum", "quality", F.greatest(*above.values()).alias("level")),
        max(strata, 1), max_false_rejection, error)
    failed = F.array_compact(F.array(*(
        F.when(level > F.col("highest"), F.lit(rule)) for rule, level in above.items())))
    return (counts.join(highest.withColumnRenamed("stratum", "of_stratum"),
                        F.col("stratum").eqNullSafe(F.col("of_stratum")), "left")
            .withColumn("failed_rules", failed)
            .select("doc_id", *COUNTS[:5], "base_failed",
                    (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
                    "failed_rules"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules(read_documents(spark, data_dir), read_labels(spark, data_dir))
