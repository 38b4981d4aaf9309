"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, group: str, order: list[str], largest: int, out: str = "rank") -> DataFrame:
    """Number the rows of each ``group`` from 0 without a gap, in column ``out``.

    ``largest`` is the row count of the largest group. Rows are dealt by a hash
    of ``order`` into blocks, numbered within each block and moved up by the
    rows of the earlier blocks, so a group that holds a large share of all rows
    is numbered by many tasks. Rows equal in all of ``order`` are numbered in
    any order. ``group`` must not be null.
    """
    blocks = max(1, ceil(sqrt(largest) / 16))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(group, "_block").orderBy(*order)
    return (
        dealt.withColumn("_at", F.row_number().over(within) - 1)
        .join(offsets, [group, "_block"])
        .withColumn(out, F.col("_before") + F.col("_at"))
        .drop("_block", "_before", "_at")
    )
