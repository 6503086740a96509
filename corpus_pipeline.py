"""Prepares documents for training a language model, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. All stages but the last return the columns of documents:

1. quality rules drop documents that fail a rule;
2. of each group of near-duplicate documents one stays, the smallest id, and of
   rows that repeat an id one;
3. passages that still occur more than once are cut from the texts;
4. documents are repeated, or left out, so that languages and quality meet
   their target weights;
5. texts become token ids, and are decoded again to prove it.

A document that cutting leaves empty is dropped by the third stage. Rows without an id
get one below zero, made from their content, so that the stages can tell them apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, mixing, near_duplicates, quality_rules, repeated_passages
from daybook.llm.common import read_documents, read_labels, written


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` in which rows without an id have one made from their content."""
    content = F.xxhash64(*(c for c in docs.columns if c != "doc_id")).bitwiseAND(2**62 - 1)
    return docs.withColumn("doc_id", F.coalesce("doc_id", -1 - content))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed and the certified quality rules."""
    docs = identified(docs)
    verdicts = quality_rules.quality_rules(docs, read_labels(spark, data_dir))
    return docs.join(verdicts.filter("not kept").select("doc_id"), "doc_id", "left_anti")


def keep_one_of_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, in one row."""
    docs = identified(docs)
    groups = near_duplicates.near_duplicates(docs, shingle=5, percent=80)
    others = groups.filter("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that occur elsewhere, with their new length."""
    return repeated_passages.cut_documents(docs).filter("text != ''").withColumn(
        "n_chars", F.char_length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as its fitted rate says."""
    docs = identified(docs)
    copies = mixing.mix_documents(docs, read_labels(spark, data_dir)).select("doc_id", "copies")
    return (docs.join(copies.filter("copies > 0"), "doc_id")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, with a check that they decode to it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_checked(docs, bpe.read_vocabulary(path))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_group),
    ("substring dedup", cut_passages),
    ("mixing to target weights", mix_domains),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on documents; each result is written and read again."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
