"""Encode transaction columns as broker payloads (the producer side of the decoder)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.dates import epoch_millis
from kassa.schemas import SNAKE_TO_CAMEL


def payload_json(df: DataFrame, columns: Sequence[str]) -> Column:
    """Compact camelCase JSON of ``columns``; a timestamp is written as epoch milliseconds."""
    types = dict(df.dtypes)
    members = []
    for c in columns:
        v = epoch_millis(c) if types[c] == "timestamp" else F.col(c)
        members.append(v.alias(SNAKE_TO_CAMEL[c]))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def encode_payloads(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raw messages ``(seq, value)`` whose values are UTF-8 JSON payloads of ``columns``."""
    return df.select("seq", payload_json(df, columns).cast("binary").alias("value"))
