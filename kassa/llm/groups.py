"""Work on groups of rows whose size has no bound."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """Deal the rows of each ``key`` so that every two of them meet in some small group.

    Groups are named by ``key``, ``lo`` and ``hi``. A key with up to ``block_rows``
    rows is one group (``lo`` = ``hi`` = 0). The members of a larger key are dealt
    into blocks by a hash, ``own``, and each two blocks form a group, so no task needs
    more than two blocks at once. Keys with a single row are left out.
    """
    shared = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(key, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    )
    return (
        rows.join(shared, key)
        .withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("lo", F.least("own", "other"))
        .withColumn("hi", F.greatest("own", "other"))
        .drop("blocks", "other")
        .repartition(key, "lo", "hi")
        .sortWithinPartitions(key, "lo", "hi")
    )


def whole_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted ``batches`` so that no group is cut; also gives each row's group number."""
    held: list[pd.DataFrame] = []
    for batch in chain(batches, [None]):
        if batch is not None and not len(batch):
            continue
        rows = pd.concat([*held, *[batch] * (batch is not None)], ignore_index=True) if held or batch is not None else None
        if rows is None:
            return
        groups = rows.groupby(by, sort=False).ngroup().to_numpy()
        # The last group may go on in the next batch.
        whole = groups < groups[-1] if batch is not None else np.ones(len(rows), bool)
        held = [rows[~whole]]
        if whole.any():
            yield rows[whole].reset_index(drop=True), groups[whole]
