"""Streaming inputs: the broker topic, or a replay log of stored messages.

On a cluster the stream comes from the broker (``kafka_stream``), where
``seq = offset * 2^20 + partition`` keeps every partition's order and is stable
on replay. Offline, stored messages are laid out as a replay log: Parquet
files of consecutive ``seq`` ranges, read back as a file stream, so micro-batches
arrive in ``seq`` order exactly as a broker would deliver them. A large
micro-batch has several files, which are decoded at the same time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.schemas import RAW_MESSAGE_SCHEMA

SEQ_PARTITION_BITS = 20


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """The topic as a stream of raw messages with ``seq`` (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    return _messages(reader.options(**options).load())


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The records that the topic holds now, for jobs over stored messages (needs the Kafka connector on the classpath)."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    return _messages(reader.options(**options).load())


def _messages(raw: DataFrame) -> DataFrame:
    return raw.select(
        (F.col("offset") * F.lit(1 << SEQ_PARTITION_BITS) + F.col("partition")).alias("seq"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("broker_ts"),
    )


def kafka_starting_offsets(positions: DataFrame, topic: str) -> str:
    """A ``startingOffsets`` option for the Kafka source from per-partition start offsets.

    ``positions`` has kafka_partition and committed_offset, one row per
    partition, so what reaches the driver is bounded by the partition count.
    """
    rows = positions.select("kafka_partition", "committed_offset").collect()
    inner = ",".join(f'"{r["kafka_partition"]}":{int(r["committed_offset"])}' for r in rows)
    return f'{{"{topic}":{{{inner}}}}}'


# Messages in one micro-batch of a replay log.
DEFAULT_BATCH_ROWS = 1_000_000
# Messages in one file. One task reads a whole file of this size, so a micro-batch needs several to keep all cores busy.
FILE_ROWS = 30_000


def files_per_batch(spark: SparkSession, batch_rows: int) -> int:
    """How many files of a replay log make up a micro-batch of ``batch_rows`` messages.

    Where there are more files than cores, every core gets equally many. One file more would leave
    the others idle while a single core reads it.
    """
    files, cores = -(-batch_rows // FILE_ROWS), spark.sparkContext.defaultParallelism
    return files if files < cores else -(-files // cores) * cores


def write_replay_log(messages: DataFrame, folder: str, batch_rows: int = DEFAULT_BATCH_ROWS, order: tuple[str, ...] = ("seq",)) -> None:
    """Lay ``messages`` out in the given ``order`` as Parquet files under ``folder``, of which ``files_per_batch`` hold about ``batch_rows`` rows.

    All files are written at once. A file stream takes the oldest files first,
    so they then get modification times in that order. The folder must be in
    a store that keeps them; one that does not is an error.
    """
    files = max(1, -(-messages.count() * files_per_batch(messages.sparkSession, batch_rows) // batch_rows))
    messages.repartitionByRange(files, *order).write.mode("errorifexists").parquet(folder)
    sc = messages.sparkSession.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")
    fs = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    written = sorted((f.getPath() for f in fs.globStatus(pattern)), key=lambda path: int(path.getName().split("-")[1]))
    first = time.time_ns() // 1_000_000
    for at, path in enumerate(written, first):
        fs.setTimes(path, at, -1)
    if written and fs.getFileStatus(written[-1]).getModificationTime() != first + len(written) - 1:
        raise RuntimeError(f"{folder} is in a store that does not keep modification times")


def replay_stream(spark: SparkSession, folder: str, batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Read a replay log, written with the same ``batch_rows``, as a stream with about so many rows in a micro-batch."""
    return (
        spark.readStream.schema(RAW_MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch(spark, batch_rows))
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def read_replay_log(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of a replay log, as a batch."""
    return spark.read.schema(RAW_MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
