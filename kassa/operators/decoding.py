"""Decode, validate and inspect raw broker payloads.

All of these run as one pass of built-in expressions over the message log,
followed where needed by a partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.dates import utc_date
from kassa.functions.decode import IS_OBJECT, KEYS, decode_payloads, field_present, field_text, parse_payloads
from kassa.schemas import COLUMN_NAMES, PAYLOAD_NAMES


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Every raw record decoded: ``seq``, ``accepted``, ``reject_reason`` and the twelve fields."""
    return decode_payloads(messages.select("seq", "value")).select(
        "seq", "accepted", "reject_reason", *COLUMN_NAMES
    )


def accepted_transactions(messages: DataFrame, *extra: str) -> DataFrame:
    """Accepted records only: ``seq``, the twelve fields and any ``extra`` message columns."""
    decoded = decode_payloads(messages.select("seq", "value", *extra))
    return decoded.where(F.col("accepted")).select("seq", *COLUMN_NAMES, *extra)


def validate_transactions(messages: DataFrame, fail_fast: bool = False) -> DataFrame:
    """One row counting all, accepted and rejected records.

    With ``fail_fast`` the job fails on the first rejected record a task
    meets, naming its ``seq`` and the broken rule, as a pipeline that stops
    at its first bad record would.
    """
    decoded = decode_payloads(messages.select("seq", "value"))
    rejected = F.count_if(~F.col("accepted"))
    if fail_fast:
        guard = F.when(
            ~F.col("accepted"),
            F.raise_error(
                F.concat(F.lit("rejected record seq="), F.col("seq").cast("string"), F.lit(": "), F.col("reject_reason"))
            ),
        )
        # Counting the guard keeps it in the plan; it is always 0 when the job succeeds.
        rejected = rejected + F.count(guard)
    return decoded.agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(F.col("accepted")).cast("bigint").alias("accepted"),
        rejected.cast("bigint").alias("rejected"),
    )


def raw_text(value: str = "value"):
    """The payload read as UTF-8, invalid bytes replaced by U+FFFD; null stays null."""
    return F.expr(f"make_valid_utf8(CAST(`{value}` AS STRING))")


def quarantine_rejects(messages: DataFrame) -> DataFrame:
    """Rejected records with their position, raw text and the first broken rule."""
    cols = ["seq", "kafka_partition", "kafka_offset", "broker_ts", "value"]
    decoded = decode_payloads(messages.select(*cols))
    return decoded.where(~F.col("accepted")).select(
        "seq", "kafka_partition", "kafka_offset", "broker_ts", raw_text().alias("raw_text"), "reject_reason"
    )


def daily_reject_rates(messages: DataFrame) -> DataFrame:
    """Per UTC broker day: records, rejected records and their share."""
    decoded = decode_payloads(messages.select("seq", "broker_ts", "value"))
    return (
        decoded.groupBy(utc_date("broker_ts").alias("broker_date"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("accepted")).alias("rejected"))
        .select(
            "broker_date",
            F.col("messages").cast("bigint"),
            F.col("rejected").cast("bigint"),
            (F.col("rejected") / F.col("messages")).alias("reject_share"),
        )
    )


def _payload_objects(messages: DataFrame) -> DataFrame:
    """Records whose value is one well-formed JSON object, with its parse."""
    parsed = parse_payloads(messages.select("seq", "value"))
    return parsed.where(F.col(IS_OBJECT))


def unknown_field_names(messages: DataFrame) -> DataFrame:
    """Top-level names outside the twelve transaction fields, with the records holding each."""
    allowed = F.array(*[F.lit(n) for n in PAYLOAD_NAMES])
    names = _payload_objects(messages).select(
        "seq", F.explode(F.array_distinct(F.array_except(F.col(KEYS), allowed))).alias("field_name")
    )
    return names.groupBy("field_name").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def field_null_counts(messages: DataFrame) -> DataFrame:
    """Per transaction field: objects missing it and objects holding JSON null for it."""
    objs = _payload_objects(messages)
    aggs = [F.count(F.lit(1)).alias("objects")]
    for i, n in enumerate(PAYLOAD_NAMES):
        present = field_present(n)
        aggs.append(F.count_if(~present).alias(f"m{i}"))
        aggs.append(F.count_if(present & field_text(n).isNull()).alias(f"n{i}"))
    totals = objs.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("field_name"),
                    F.col(f"m{i}").alias("missing"),
                    F.col(f"n{i}").alias("null_value"),
                )
                for i, n in enumerate(PAYLOAD_NAMES)
            ]
        )
    ).alias("r")
    return totals.select(F.col("objects"), rows).select(
        F.col("r.field_name").alias("field_name"),
        F.col("objects").cast("bigint").alias("objects"),
        F.col("r.missing").cast("bigint").alias("missing"),
        F.col("r.null_value").cast("bigint").alias("null_value"),
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once, byte for byte.

    Groups on a SHA-256 digest and the length of the bytes instead of the
    payload itself, so the shuffle carries 40 bytes per record rather than the
    whole payload.
    """
    keyed = messages.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        F.sha2(F.col("value"), 256).alias("digest"),
        F.length("value").alias("n_bytes"),
        "seq",
        "kafka_partition",
    )
    return (
        keyed.groupBy("digest", "n_bytes")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("kafka_partition").alias("partitions"),
        )
        .where(F.col("copies") >= 2)
        .select("first_seq", "last_seq", F.col("copies").cast("bigint"), F.col("partitions").cast("bigint"))
    )


# Byte-identical repeated payloads in SQL (DuckDB dialect), over a view named tx_messages.
DUPLICATE_PAYLOADS_SQL = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies, count(DISTINCT kafka_partition) AS partitions
FROM tx_messages
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
HAVING count(*) >= 2
"""
