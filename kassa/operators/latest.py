"""Latest version per key: the net effect of keyed upserts.

An upsert keyed by transaction id leaves, per id, the last-arrived version.
``row_number() == 1`` over the key ordered by arrival plans as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards
at most one row per key even when one id is re-sent very often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.schemas import COLUMN_NAMES, TRANSACTION_FIELDS


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: str, *then_by: str) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` value (ties broken by ``then_by``, largest first)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in (order_by, *then_by)])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def transaction_versions(tx: DataFrame) -> DataFrame:
    """The latest transactions as rows of a keyed table, with their ``seq`` as ``version``."""
    return latest_transactions(tx).withColumnRenamed("seq", "version")


def latest_transactions(tx: DataFrame) -> DataFrame:
    """Per transaction id, its accepted record with the largest ``seq``, nulls included."""
    return latest_by_key(tx.select("seq", *COLUMN_NAMES), ["transaction_id"], "seq")


def compact_transactions_table(store: DataFrame) -> DataFrame:
    """Current content of a transactions table written as appended micro-batches.

    Per ``transaction_id``, the row of the highest ``batch_id``; rows of one id
    within one batch are identical, so repeats collapse.
    """
    return latest_by_key(store.select(*COLUMN_NAMES, "batch_id"), ["transaction_id"], "batch_id")


def resent_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids sent more than once, and whether later sends changed the content.

    ``versions`` counts distinct tuples of the eleven other fields, with nulls
    equal to each other. The shuffle carries a digest of them.
    """
    # A sum with 0.0 makes -0.0 equal to it.
    others = [F.col(c) + 0.0 if t.typeName() == "double" else F.col(c) for _, c, t in TRANSACTION_FIELDS if c != "transaction_id"]
    content = F.unhex(F.sha2(F.to_json(F.array(*[F.struct(c.cast("string")) for c in others]), {"ignoreNullFields": "false"}), 256))
    return (
        tx.select("transaction_id", "seq", content.alias("content"))
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("sends"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_distinct("content").cast("bigint").alias("versions"),
        )
        .where(F.col("sends") >= 2)
        .withColumn("changed", F.col("versions") > 1)
    )


# The current transactions table in SQL (DuckDB dialect), over a view named tx_store.
COMPACT_TRANSACTIONS_TABLE_SQL = """
SELECT transaction_id, product_id, product_name, product_category, product_price, product_quantity,
       product_brand, total_amount, currency, customer_id, transaction_date, payment_method, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) AS rn FROM tx_store) AS ranked
WHERE rn = 1
"""
