"""Tables for a sales dashboard: sales with clean categories and US dollar amounts, products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.dates import utc_date
from kassa.operators.prices import with_rates


def category_names(latest: DataFrame) -> DataFrame:
    """``(product_category, category)``: every spelling in use, and the one name that stands for it.

    Spellings that differ in case or in spaces at their ends are one category. The most frequent one without
    those spaces names it; of equally frequent ones, the smallest.
    """
    spellings = latest.groupBy("product_category").agg(F.count(F.lit(1)).alias("n")).withColumn("name", F.trim("product_category"))
    names = spellings.groupBy("name").agg(F.sum("n").alias("n")).groupBy(F.lower("name").alias("id")).agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("category"))
    return spellings.withColumn("id", F.lower("name")).join(names, "id").select("product_category", "category")


def daily_rates(latest: DataFrame, rates: DataFrame) -> DataFrame:
    """``(currency, sales_date, rate)``: what each currency was worth in US dollars on each day that it was paid in."""
    days = latest.groupBy(F.upper("currency").alias("currency"), utc_date("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("records"))
    return with_rates(days, rates).where("rate is not null").select("currency", F.col("day").alias("sales_date"), "rate")


def sales(latest: DataFrame, names: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per transaction, with its category's name and its amount in US dollars, if its currency had a rate.

    ``names`` and ``rates`` come from ``category_names`` and ``daily_rates``. Both are small next to the sales;
    stored as files, they have a known size, and Spark broadcasts them if it is small enough.
    """
    rows = latest.select(
        "transaction_id",
        utc_date("transaction_date").alias("sales_date"),
        "product_id",
        "customer_id",
        "product_category",
        F.upper("currency").alias("currency"),
        F.col("product_quantity").alias("units"),
        F.col("total_amount").alias("sales"),
    )
    return rows.join(names, "product_category").join(rates, ["currency", "sales_date"], "left").withColumn("sales_usd", F.col("sales") * F.col("rate"))


def products(latest: DataFrame) -> DataFrame:
    """Every product sold, with the name and brand of its last sale to arrive."""
    newest = F.max_by(F.struct("product_name", "product_brand"), "seq").alias("newest")
    return latest.where("product_id is not null").groupBy("product_id").agg(newest).select("product_id", "newest.*")


def customers(latest: DataFrame) -> DataFrame:
    """Every customer, with the times of the first and the last purchase."""
    at = F.col("transaction_date")
    return latest.where("customer_id is not null").groupBy("customer_id").agg(F.min(at).alias("first_purchase"), F.max(at).alias("last_purchase"))
