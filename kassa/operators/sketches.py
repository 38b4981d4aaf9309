"""Approximate summaries with bounded error and small, fixed memory per group.

These use Spark's mergeable sketch aggregates, so the map side of the
shuffle sends one small sketch per group and task instead of raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.dates import utc_date
from kassa.session import materialize

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is 5 sigma.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_day(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact record count and estimated distinct customers per UTC day."""
    return tx.groupBy(utc_date("transaction_date").alias("transaction_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers"),
    )


def approx_amount_quantiles_per_category(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact record count and the estimated median, 90th and 99th percentile of amounts per category.

    Each estimate is a value that occurs in the category.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        tx.groupBy(F.col("product_category").alias("category"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"), q.alias("_q"))
        .select(
            "category",
            "records",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_hitter_products(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all records, with their record counts.

    Counts per product are exact and come from a partially aggregated hash
    aggregation, whose map-side state is bounded by the distinct products of a
    task. The record total is the sum of the same per-product counts (the null
    id included). They are stored once, so the records are read once. Exact
    counts satisfy any approximation bound.
    """
    counts = materialize(tx.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_records")))
    total = counts.agg(F.sum("est_records")).scalar()
    return counts.where(F.col("product_id").isNotNull() & (F.col("est_records") >= F.lit(share) * total)).select(
        "product_id", F.col("est_records").cast("bigint")
    )
