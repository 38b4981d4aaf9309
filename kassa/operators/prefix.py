"""Order-dependent maxima computed without gathering the data into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, value: str, width: int, out: str = "max_before") -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``seq`` (null for the first row).

    Rows are cut into ``seq`` blocks of ``width``. Each block's maximum is
    taken with a partial aggregation; a window over the table of block maxima
    (one row per block, so its size is the record count divided by the block
    size) gives the maximum of all earlier blocks, and a window within each
    block adds the earlier rows of the same block.
    """
    blocked = df.withColumn("_block", F.floor(F.col("seq") / F.lit(width)))
    block_max = blocked.groupBy("_block").agg(F.max(value).alias("_bmax"))
    earlier_blocks = block_max.select(
        "_block", F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior")
    )
    within = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.join(earlier_blocks, "_block", "left")
        .withColumn(out, F.greatest(F.col("_prior"), F.max(value).over(within)))
        .drop("_block", "_prior")
    )
