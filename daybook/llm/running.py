"""Places and running hashes within the groups of an ordered table.

A window function would sort each group in one task. Here the rows of all groups
are dealt out by ranges of their order, so a group of any size spreads over many
tasks. Each task counts on its own; then groups that cross a border get what the
ranges before it hold of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from daybook.llm.common import written


def running(df: DataFrame, group: str, order: list[str], keep: list[str], xors: tuple[str, ...] = ()) -> DataFrame:
    """``group`` and ``keep`` columns, ``place`` (1 for the first row of a group) and
    per column x of ``xors`` the column x_so_far: XOR of the group's values up to here.

    ``group`` is a column of longs. Equal rows get places in any order.
    """
    # The row number lets even equal rows go to different tasks.
    ordered = df.withColumn("row", F.monotonically_increasing_id())
    ordered = ordered.repartitionByRange(group, *order, "row").sortWithinPartitions(group, *order, "row")
    ordered = ordered.select(group, *keep)
    so_far = [f"{x}_so_far" for x in xors]
    schema = StructType([*ordered.schema, *(StructField(c, LongType()) for c in ("part", "place", *so_far))])
    arrow = to_arrow_schema(schema)

    def count(batches):
        part, last, seen, carried = TaskContext.get().partitionId(), None, 0, np.zeros(len(xors), np.int64)
        for b in batches:
            if not b.num_rows:
                continue
            groups, at = b.column(0).to_numpy(), np.arange(b.num_rows)
            starts = np.r_[True, groups[1:] != groups[:-1]]
            first = np.maximum.accumulate(np.where(starts, at, 0))
            goes_on = (first == 0) & (groups[0] == last)
            place = at - first + 1 + np.where(goes_on, seen, 0)
            totals = []
            for x, before in zip(xors, carried):
                acc = np.r_[0, np.bitwise_xor.accumulate(b.column(b.schema.get_field_index(x)).to_numpy())]
                totals.append(acc[1:] ^ acc[first] ^ np.where(goes_on, before, 0))
            last, seen, carried = groups[-1], place[-1], np.array([t[-1] for t in totals], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, *map(pa.array, [np.full(b.num_rows, part), place, *totals])], schema=arrow)

    counted = written(ordered.mapInArrow(count, schema), "running")
    parts = counted.groupBy(group, "part").agg(
        F.count(F.lit(1)).alias("rows"), *(F.bit_xor(x).alias(x) for x in xors))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    crossing = parts.select(group, "part", F.sum("rows").over(before).alias("rows_before"), *(
        F.bit_xor(x).over(before).alias(f"{x}_before") for x in xors)).filter("rows_before > 0")
    # Only the first group of a range can have rows before it: one row per range at most.
    return counted.join(F.broadcast(crossing), [group, "part"], "left").select(
        group, *keep, (F.col("place") + F.coalesce("rows_before", F.lit(0))).alias("place"), *(
            F.col(s).bitwiseXOR(F.coalesce(f"{x}_before", F.lit(0))).alias(s) for x, s in zip(xors, so_far)))
