"""Business reports built on accepted transactions or on the totals.

Each report is an aggregation with a map-side partial step, followed where
needed by a join or window over the small aggregated table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.dates import epoch_millis, utc_date, utc_month, utc_year
from kassa.functions.money import as_amount, exact_sum

DAY_MILLIS = 86_400_000


def _month_index(year: str = "year", month: str = "month") -> F.Column:
    return F.col(year) * 12 + F.col(month) - 1


def category_share_per_month(tx: DataFrame) -> DataFrame:
    """Each category's share of its month's sales."""
    per_cat = tx.groupBy(
        utc_year("transaction_date").alias("year"),
        utc_month("transaction_date").alias("month"),
        F.col("product_category").alias("category"),
    ).agg(F.sum(as_amount("total_amount")).alias("_sum"))
    month = Window.partitionBy("year", "month")
    return per_cat.select(
        "year",
        "month",
        "category",
        F.col("_sum").cast("double").alias("total_sales"),
        F.sum("_sum").over(month).cast("double").alias("month_sales"),
    ).withColumn(
        "share",
        F.when(F.col("month_sales") != 0, F.col("total_sales") / F.col("month_sales")),
    )


def month_over_month_growth(per_category_month: DataFrame) -> DataFrame:
    """Change of each category's sales against the calendar month just before.

    ``per_category_month`` has year, month, category and total_sales, one row
    per category and month. The previous row of the category (a window over
    the category's months, null categories forming their own group) is the
    previous calendar month only when its month index is one less.
    """
    by_category = Window.partitionBy("category").orderBy("_idx")
    ordered = per_category_month.select("year", "month", "category", "total_sales", _month_index().alias("_idx"))
    with_prev = ordered.select(
        "*",
        F.lag("total_sales").over(by_category).alias("_lag_sales"),
        F.lag("_idx").over(by_category).alias("_lag_idx"),
    )
    prev = F.when(F.col("_lag_idx") == F.col("_idx") - 1, F.col("_lag_sales"))
    growth = F.when(
        prev.isNotNull() & (prev != 0), (F.col("total_sales") - prev) / F.abs(prev)
    )
    return with_prev.select("year", "month", "category", "total_sales", prev.alias("prev_sales"), growth.alias("growth"))


def top_products_per_category(tx: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` best-selling products of each category by all-time sales.

    Ranked by sales descending, ties by product id ascending; null ids are
    skipped. The rank filter plans as a per-partition group limit before the
    shuffle.
    """
    per_product = (
        tx.where(F.col("product_id").isNotNull())
        .groupBy(F.col("product_category").alias("category"), "product_id")
        .agg(F.sum(as_amount("total_amount")).alias("_sum"))
    )
    w = Window.partitionBy("category").orderBy(F.col("_sum").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("category", F.col("rank").cast("int"), "product_id", F.col("_sum").cast("double").alias("total_sales"))
    )


def cumulative_sales_in_month(tx: DataFrame) -> DataFrame:
    """Daily sales with the month-to-date running total."""
    per_day = tx.groupBy(utc_date("transaction_date").alias("transaction_date")).agg(
        F.sum(as_amount("total_amount")).alias("_sum")
    )
    w = (
        Window.partitionBy(F.year("transaction_date"), F.month("transaction_date"))
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_day.select(
        "transaction_date",
        F.col("_sum").cast("double").alias("day_sales"),
        F.sum("_sum").over(w).cast("double").alias("month_to_date"),
    )


def refunds_per_month(tx: DataFrame) -> DataFrame:
    """Returns and refunds per month and their share of gross sales."""
    amt = as_amount("total_amount")
    agg = tx.groupBy(utc_year("transaction_date").alias("year"), utc_month("transaction_date").alias("month")).agg(
        F.count_if((F.col("product_quantity") < 0) | (F.col("total_amount") < 0)).cast("bigint").alias("refund_records"),
        F.coalesce(F.sum(F.when(F.col("total_amount") < 0, amt)), F.lit(0)).alias("_refund"),
        F.coalesce(F.sum(F.when(F.col("total_amount") > 0, amt)), F.lit(0)).alias("_gross"),
    )
    return agg.select(
        "year",
        "month",
        "refund_records",
        F.col("_refund").cast("double").alias("refund_amount"),
        F.col("_gross").cast("double").alias("gross_sales"),
        F.when(F.col("_gross") != 0, -F.col("_refund").cast("double") / F.col("_gross").cast("double")).alias(
            "refund_share"
        ),
    )


def customer_activity_per_month(tx: DataFrame) -> DataFrame:
    """Active and first-time customers per UTC month, in one pass over the records.

    Records are first reduced to one row per (customer, month); a window over
    each customer's months (at most one row per month) finds the month of the
    customer's earliest record.
    """
    per_customer_month = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", utc_year("transaction_date").alias("year"), utc_month("transaction_date").alias("month"))
        .agg(F.min("transaction_date").alias("_first_in_month"))
    )
    customer = Window.partitionBy("customer_id")
    flagged = per_customer_month.withColumn(
        "_is_new", F.col("_first_in_month") == F.min("_first_in_month").over(customer)
    )
    return flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.count_if("_is_new").cast("bigint").alias("new_customers"),
    )


def dedup_sales_per_month(latest: DataFrame) -> DataFrame:
    """Monthly sales counting each transaction once, in its last-arrived version."""
    return latest.groupBy(
        utc_year("transaction_date").alias("year"), utc_month("transaction_date").alias("month")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("transactions"), exact_sum("total_amount").alias("total_sales"))


def amount_mismatch(tx: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Records whose total amount differs from price times quantity by more than ``tolerance``."""
    expected = F.col("product_price") * F.col("product_quantity")
    return (
        tx.select("seq", "transaction_id", expected.alias("expected_amount"), "total_amount")
        .withColumn("difference", F.col("total_amount") - F.col("expected_amount"))
        .where(F.abs(F.col("difference")) > F.lit(tolerance))
    )


def late_arrivals(tx_with_broker_ts: DataFrame, threshold_ms: int = DAY_MILLIS) -> DataFrame:
    """Records that reached the broker more than ``threshold_ms`` after their transaction time."""
    delay = epoch_millis("broker_ts") - epoch_millis("transaction_date")
    return (
        tx_with_broker_ts.select("seq", "transaction_id", "transaction_date", "broker_ts", delay.alias("delay_ms"))
        .where(F.col("delay_ms") > F.lit(threshold_ms))
    )


__all__ = [
    "category_share_per_month",
    "month_over_month_growth",
    "top_products_per_category",
    "cumulative_sales_in_month",
    "refunds_per_month",
    "customer_activity_per_month",
    "dedup_sales_per_month",
    "amount_mismatch",
    "late_arrivals",
]
