"""Keep the raw records of a topic beyond its retention, and find them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from kassa.functions.dates import utc_date
from kassa.schemas import RAW_MESSAGE_SCHEMA, TableLayout
from kassa.session import new_run_dir
from kassa.sinks.keyed_table import KeyedTable
from kassa.sources.tables import MESSAGE_COLUMNS, read_messages

FILED_BY = ["topic", "broker_date"]
POSITION = ["topic", "kafka_partition", "kafka_offset"]
ARCHIVE_SCHEMA = StructType([*RAW_MESSAGE_SCHEMA.fields, StructField("broker_date", DateType())])
MANIFEST = TableLayout(
    "manifest",
    StructType(
        [
            StructField("topic", StringType()),
            StructField("broker_date", DateType()),
            StructField("kafka_partition", IntegerType()),
            StructField("archived", LongType()),
            StructField("first_offset", LongType()),
            StructField("last_offset", LongType()),
            StructField("value_bytes", LongType()),
        ]
    ),
    ("topic", "broker_date", "kafka_partition"),
)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived records with ``broker_date``; filters on ``topic`` and ``broker_date`` open only the files of these days."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{folder}/records")


def archive_topic(spark: SparkSession, data_dir: str, folder: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Archive every raw record by topic and UTC day of its broker time; returns the archive's manifest.

    The manifest has one row per topic, day and partition: the number of records, their smallest and largest
    offset and the bytes of their values. Undecodable and repeated payloads are kept as they are. Records whose
    position is in the archive of ``folder`` already are not added again, so an interrupted run is simply repeated.
    """
    folder = folder or new_run_dir(spark, "archive")
    messages = read_messages(spark, data_dir, MESSAGE_COLUMNS) if messages is None else messages
    new = messages.withColumn("broker_date", utc_date("broker_ts"))
    manifest = KeyedTable(spark, f"{folder}/manifest", MANIFEST, max_files=1)
    if manifest.exists():
        # Positions alone are compared, and only those of days that have new records.
        days = new.select(*FILED_BY).distinct()
        new = new.join(read_archive(spark, folder).join(days, FILED_BY, "left_semi").select(*POSITION), POSITION, "left_anti")
    else:
        manifest.create_if_absent()
    new.write.mode("append").partitionBy(*FILED_BY).parquet(f"{folder}/records")
    count = F.count(F.lit(1))
    filed = read_archive(spark, folder).groupBy(*MANIFEST.key).agg(
        count.alias("archived"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
    )
    return manifest.replace(filed).withColumnRenamed("archived", "records")
