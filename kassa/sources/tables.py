"""Read the stored input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Readers select only the columns a job needs so the scan prunes the
rest; filters applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kassa.session import table_path

MESSAGE_COLUMNS = ["seq", "topic", "kafka_partition", "kafka_offset", "msg_key", "value", "broker_ts"]


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One stored table, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_messages(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The raw broker records (``tx_messages``)."""
    return read_table(spark, data_dir, "tx_messages", columns or ["seq", "value"])
