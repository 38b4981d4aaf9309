"""Consumer-group positions on the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def committed_positions(offsets: DataFrame, group_id: str | None = None) -> DataFrame:
    """Current position per (group, partition): the latest commit by time, ties to the larger offset.

    A reset can make the current position lower than an earlier commit; the
    latest commit still wins.
    """
    df = offsets if group_id is None else offsets.where(F.col("group_id") == group_id)
    return df.groupBy("group_id", "kafka_partition").agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed_offset")
    )


def partition_ends(messages: DataFrame) -> DataFrame:
    """The next offset to be written in each partition: largest offset plus one."""
    return messages.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each partition."""
    return (
        committed_positions(offsets)
        .join(partition_ends(messages), "kafka_partition", "inner")
        .select(
            "group_id",
            "kafka_partition",
            F.col("end_offset").cast("bigint"),
            F.col("committed_offset").cast("bigint"),
            (F.col("end_offset") - F.col("committed_offset")).cast("bigint").alias("lag"),
        )
    )


def resumed_messages(messages: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Messages at or after the group's committed position in their partition.

    A partition the group never committed starts at offset 0. The positions
    are one row per partition of one group, so their number is bounded by the
    topic's partition count; they become a plain filter, which the scan uses
    to skip earlier records.
    """
    starts = committed_positions(offsets, group_id).select("kafka_partition", "committed_offset").dropna().collect()
    if not starts:
        return messages.where("kafka_offset >= 0")
    known = ", ".join(str(r["kafka_partition"]) for r in starts)
    uncommitted = f"((kafka_partition IS NULL OR kafka_partition NOT IN ({known})) AND kafka_offset >= 0)"
    ranges = [f"(kafka_partition = {r['kafka_partition']} AND kafka_offset >= {r['committed_offset']})" for r in starts]
    return messages.where(" OR ".join([uncommitted, *ranges]))


def new_commits(messages: DataFrame, group_id: str) -> DataFrame:
    """Offsets to commit after reading ``messages``: each partition's end offset."""
    ends = partition_ends(messages)
    return ends.select(
        F.lit(group_id).alias("group_id"),
        "kafka_partition",
        F.col("end_offset").cast("bigint").alias("committed_offset"),
        F.current_timestamp().alias("commit_ts"),
    )


# Consumer lag in SQL (DuckDB dialect), over views named tx_messages and consumer_offsets.
CONSUMER_LAG_SQL = """
WITH positions AS (
  SELECT group_id, kafka_partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
  FROM consumer_offsets GROUP BY group_id, kafka_partition
), ends AS (
  SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM tx_messages GROUP BY kafka_partition
)
SELECT p.group_id, p.kafka_partition, e.end_offset, p.committed_offset, e.end_offset - p.committed_offset AS lag
FROM positions p JOIN ends e ON p.kafka_partition = e.kafka_partition
"""
