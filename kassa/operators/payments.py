"""Payments far above what their customer usually pays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from kassa.functions.money import as_amount

#: How many payments each customer made so far in each currency, and what they add up to.
HISTORY = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("currency", StringType()),
        StructField("payments", LongType()),
        StructField("paid", DecimalType(38, 6)),
    ]
)
_WHOSE = ["customer_id", "currency"]


def with_history(payments: DataFrame, history: DataFrame) -> DataFrame:
    """``payments`` with the number and sum of the customer's earlier ones in the same currency, which go on from ``history``.

    Null is a currency of its own. Amounts add up as exact decimals of six places.
    """
    known = history.join(payments.select("customer_id").distinct(), "customer_id", "left_semi")
    own = payments.withColumns({"payments": F.lit(1).cast("bigint"), "paid": as_amount("total_amount")})
    # What a customer paid before comes first, since it has no ``seq``.
    earlier = Window.partitionBy(*_WHOSE).orderBy(F.col("seq").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    rows = own.unionByName(known, allowMissingColumns=True)
    sums = {"earlier_payments": F.coalesce(F.sum("payments").over(earlier), F.lit(0)), "earlier_paid": F.sum("paid").over(earlier)}
    return rows.withColumns(sums).where("seq is not null").select(*payments.columns, *sums)


def unusual(payments: DataFrame, at_least: int, times: float) -> DataFrame:
    """Payments of more than ``times`` the mean of the customer's earlier ones, of which there are ``at_least`` so many."""
    usual = F.try_divide(F.col("earlier_paid").cast("double"), F.col("earlier_payments"))
    return (
        payments.where(F.col("earlier_payments") >= at_least)
        .withColumn("usual_amount", usual)
        .withColumn("ratio", F.try_divide("total_amount", "usual_amount"))
        .where(F.col("ratio") > times)
    )


def latest_history(history: DataFrame) -> DataFrame:
    """One row per customer and currency. Payments are positive, so the largest figures are the latest."""
    return history.groupBy(*_WHOSE).agg(F.max("payments").alias("payments"), F.max("paid").alias("paid"))


def history_after(payments: DataFrame) -> DataFrame:
    """The history of every customer in ``payments``, which come from ``with_history``, after the last of them."""
    paid = F.coalesce("earlier_paid", F.lit(0)) + as_amount("total_amount")
    return payments.groupBy(*_WHOSE).agg((F.max("earlier_payments") + 1).alias("payments"), F.max(paid).alias("paid"))
