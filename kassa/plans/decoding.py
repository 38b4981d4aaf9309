"""Jobs over the raw message log: decoding, validation and input-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import decoding as ops
from kassa.sources.tables import MESSAGE_COLUMNS, read_messages


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record decoded into the twelve typed fields, marked accepted or rejected."""
    return ops.decode_transactions(read_messages(spark, data_dir))


def validate_transactions(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Counts of all, accepted and rejected records; fails on a reject when ``fail_fast``."""
    return ops.validate_transactions(read_messages(spark, data_dir), fail_fast=fail_fast)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records with raw text, broker position and the first broken rule."""
    return ops.quarantine_rejects(read_messages(spark, data_dir, MESSAGE_COLUMNS))


def daily_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and rejects per UTC broker day."""
    return ops.daily_reject_rates(read_messages(spark, data_dir, ["seq", "broker_ts", "value"]))


def unknown_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload field names outside the transaction schema and how many records carry each."""
    return ops.unknown_field_names(read_messages(spark, data_dir))


def field_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction field, payloads missing it and payloads holding JSON null."""
    return ops.field_null_counts(read_messages(spark, data_dir))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once byte for byte."""
    return ops.duplicate_payloads(read_messages(spark, data_dir, ["seq", "kafka_partition", "value"]))
