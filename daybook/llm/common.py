"""What the corpus operators share: the tables and whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.session import run_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """documents: doc_id, text, lang, source, n_chars; one row per document."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """labels: doc_id, quality, toxic; 0, 1 or null for some documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared work folder, so that later steps read
    it instead of computing it again, also after an executor is lost."""
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/table"
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")  # frees the job's shuffle files at its end
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, columns: list[str], schema: str,
             make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """One row per row, from a Python function of the named columns' values.

    ``make()`` runs once per task, for state such as caches, and returns the
    function.
    """
    def make_block():
        fn = make()
        return lambda *values: list(zip(*map(fn, *values)))
    return map_blocks(df, columns, schema, make_block)


def map_blocks(df: DataFrame, columns: list[str], schema: str,
               make: Callable[[], Callable[..., list]], block_bytes: int = 2_000_000) -> DataFrame:
    """Rows from a function of a block of rows, given as one list per column.

    It returns the output columns, of any common length, or an empty list for
    no rows. Blocks hold about ``block_bytes`` or a single longer row.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(fields)

    def run(batches):
        fn = make()
        for b in batches:
            rows = max(1, int(b.num_rows * block_bytes / max(b.nbytes, 1)))
            for start in range(0, b.num_rows, rows):
                out = fn(*(c.to_pylist() for c in b.slice(start, rows).columns))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=f.type) for c, f in zip(out, arrow)], schema=arrow)

    return df.select(*columns).mapInArrow(run, fields)


def share(key: str) -> F.Column:
    """A repeatable number in 0..1 from a key's text, for bounded samples."""
    return F.crc32(F.concat(F.lit("s"), F.col(key).cast("string"))) / F.lit(2.0 ** 32)
