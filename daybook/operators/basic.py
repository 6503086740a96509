"""Small generic table operations used by the jobs and by callers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed (old name -> new name)."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def keyed_update(df: DataFrame, key: str, key_value, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on every row whose ``key`` equals
    ``key_value``; other rows are unchanged, no row is added or removed."""
    types = dict(df.dtypes)
    match = F.col(key) == F.lit(key_value).cast(types[key])
    return df.withColumn(column, F.when(match, F.lit(value).cast(types[column]))
                         .otherwise(F.col(column)))


def month_floor(c: str = "date") -> F.Column:
    """The first day of a date's month."""
    return F.trunc(F.col(c), "month")


def select_worksheet(grids: DataFrame, workbook: str, worksheet: str) -> DataFrame:
    """The fetched grids of one worksheet of one workbook."""
    return grids.where(F.col("workbook").eqNullSafe(workbook) & F.col("worksheet").eqNullSafe(worksheet))


def date_slice(log: DataFrame, min_date: str) -> DataFrame:
    """Rows dated on or after ``min_date`` (NULL dates drop out)."""
    return log.where(F.col("date") >= F.lit(min_date).cast("date"))


def date_between(log: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows dated within [lo, hi], both ends inclusive."""
    return log.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
