"""Exact repeats of payloads within a limited time.

Time is cut into spans. Of equal payloads in one span, all but the first repeat another; whether the first
does follows from the last one before it. So records are counted per payload and span, and a payload that makes up
much of the stream costs each task one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from kassa.functions.dates import utc_month, utc_year
from kassa.functions.money import as_amount

#: The payloads that are remembered, with the time in microseconds at which each was last seen.
REMEMBERED = StructType([StructField("payload", BinaryType()), StructField("last", LongType())])


def payload_spans(records: DataFrame, remembered: DataFrame, span_micros: int) -> DataFrame:
    """Accepted ``records`` per payload and span of time: ``n`` of them, and whether the first is ``kept``.

    ``records`` come after all ``remembered`` ones and have ``value``, ``broker_ts`` and the transaction fields.
    """
    at = F.unix_micros("broker_ts")
    spans = records.groupBy(F.unhex(F.sha2("value", 256)).alias("payload"), F.floor(at / F.lit(span_micros)).alias("span")).agg(
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.first(utc_year("transaction_date")).alias("year"),  # equal payloads have equal fields
        F.first(utc_month("transaction_date")).alias("month"),
        F.first(as_amount("total_amount")).alias("amount"),
    )
    earlier = F.lag("last").over(Window.partitionBy("payload").orderBy(F.col("first").asc_nulls_first()))
    seen = spans.unionByName(remembered, allowMissingColumns=True).withColumn("earlier", earlier)
    return seen.withColumn("kept", F.col("earlier").isNull() | (F.col("first") - F.col("earlier") > span_micros))


def kept_per_month(spans: DataFrame) -> DataFrame:
    """``(year, month, kept, repeats_dropped, total)`` of the counted records."""
    kept = F.col("kept").cast("bigint")
    return spans.where("n is not null").groupBy("year", "month").agg(
        F.sum(kept).alias("kept"), F.sum(F.col("n") - kept).alias("repeats_dropped"), F.sum(F.when(F.col("kept"), F.col("amount")).otherwise(0)).alias("total")
    )


def still_remembered(spans: DataFrame, span_micros: int) -> DataFrame:
    """The payloads that a later record could repeat: those seen no longer than a span before the latest record."""
    latest = spans.agg(F.max("last")).scalar()
    return spans.where(F.col("last") >= latest - span_micros).groupBy("payload").agg(F.max("last").alias("last"))
