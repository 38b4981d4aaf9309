"""Sales totals by category, day, month and other breakdowns.

Inputs are accepted transactions (``seq`` plus the twelve fields). Amounts are
summed exactly as given: re-sent ids and repeated payloads count every time,
negatives included, currencies mixed, never recomputed from price and
quantity. Dates and months are UTC. Grouping strings compare exactly and a
null forms its own group. Every total is a hash aggregation with a map-side
partial step, so a hot key costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from kassa.functions.dates import utc_date, utc_month, utc_year
from kassa.functions.money import as_amount, exact_sum


def _behind(tracked: bool, version: str = "seq") -> list[Column]:
    """What a keyed table needs to tell a newer total from an older one."""
    return [F.max(version).alias("version"), F.count(F.lit(1)).alias("records")] if tracked else []


def sales_per_category(tx: DataFrame, tracked: bool = False) -> DataFrame:
    """All-time sales per category, labelled with the date of its first-arriving record.

    The label is the UTC date of the category's record with the smallest
    ``seq``, not its earliest date: a rolling reduce that keeps the first
    record's date produces exactly this. ``tracked`` totals, here and below, carry
    the largest ``seq`` and the number of records behind them.
    """
    rows = tx.groupBy(F.col("product_category").alias("category")).agg(
        F.min_by(utc_date("transaction_date"), F.col("seq")).alias("transaction_date"),
        exact_sum("total_amount").alias("total_sales"),
        *_behind(tracked),
    )
    return rows.select("transaction_date", "category", "total_sales", *rows.columns[3:])


def sales_per_category_daily(tx: DataFrame) -> DataFrame:
    """Sales per UTC day and category, the grain of the category table's key."""
    return tx.groupBy(
        utc_date("transaction_date").alias("transaction_date"), F.col("product_category").alias("category")
    ).agg(exact_sum("total_amount").alias("total_sales"))


def sales_per_day(tx: DataFrame, tracked: bool = False) -> DataFrame:
    """True sales total per UTC calendar day."""
    return tx.groupBy(utc_date("transaction_date").alias("transaction_date")).agg(
        exact_sum("total_amount").alias("total_sales"), *_behind(tracked)
    )


def sales_per_instant(tx: DataFrame) -> DataFrame:
    """Sales per exact millisecond instant with the instant's last ``seq``."""
    return tx.groupBy(F.col("transaction_date").alias("instant")).agg(
        F.sum(as_amount("total_amount")).alias("total"), F.max("seq").alias("last_seq")
    )


def last_instant_of_day(instants: DataFrame, tracked: bool = False) -> DataFrame:
    """Per UTC day, the total of the instant with the largest last ``seq``."""
    return instants.groupBy(utc_date("instant").alias("transaction_date")).agg(
        F.max_by("total", "last_seq").cast("double").alias("total_sales"), *_behind(tracked, "last_seq")[:1]
    )


def sales_per_day_last_instant(tx: DataFrame, tracked: bool = False) -> DataFrame:
    """Daily figure of a sink that keys days by millisecond: the last-written instant's sum.

    A rolling reduce keyed by the full timestamp writes one total per
    millisecond, and a table keyed by date keeps whichever was written last.
    Each day therefore holds the sum of its instant with the largest last
    ``seq``; other instants of the day are overwritten.
    """
    return last_instant_of_day(sales_per_instant(tx), tracked)


def sales_per_month(tx: DataFrame, tracked: bool = False) -> DataFrame:
    """Sales per UTC calendar year and month."""
    return tx.groupBy(
        utc_year("transaction_date").alias("year"), utc_month("transaction_date").alias("month")
    ).agg(exact_sum("total_amount").alias("total_sales"), *_behind(tracked))


def _records() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("records")


def sales_per_category_month(tx: DataFrame) -> DataFrame:
    """Records and sales per category per UTC month."""
    return tx.groupBy(
        utc_year("transaction_date").alias("year"),
        utc_month("transaction_date").alias("month"),
        F.col("product_category").alias("category"),
    ).agg(_records(), exact_sum("total_amount").alias("total_sales"))


def sales_per_currency_month(tx: DataFrame) -> DataFrame:
    """Records and sales per currency per UTC month, with no conversion between currencies."""
    return tx.groupBy(
        utc_year("transaction_date").alias("year"), utc_month("transaction_date").alias("month"), "currency"
    ).agg(_records(), exact_sum("total_amount").alias("total_sales"))


def sales_per_payment_method_day(tx: DataFrame) -> DataFrame:
    """Records and sales per payment method per UTC day."""
    return tx.groupBy(utc_date("transaction_date").alias("transaction_date"), "payment_method").agg(
        _records(), exact_sum("total_amount").alias("total_sales")
    )


def sales_per_brand_category(tx: DataFrame) -> DataFrame:
    """All-time units and sales per brand within each category."""
    return tx.groupBy(F.col("product_category").alias("category"), F.col("product_brand").alias("brand")).agg(
        F.sum("product_quantity").cast("bigint").alias("units"), exact_sum("total_amount").alias("total_sales")
    )


def sales_per_customer(tx: DataFrame) -> DataFrame:
    """Lifetime records, distinct transactions, sales and first and last purchase per customer."""
    return tx.groupBy("customer_id").agg(
        _records(),
        F.count_distinct("transaction_id").cast("bigint").alias("distinct_transactions"),
        exact_sum("total_amount").alias("total_sales"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )


def sales_per_product(tx: DataFrame) -> DataFrame:
    """All-time records, units and sales per product, with the name on its last-arrived record."""
    return tx.groupBy("product_id").agg(
        F.max_by("product_name", "seq").alias("product_name"),
        _records(),
        F.sum("product_quantity").cast("bigint").alias("units"),
        exact_sum("total_amount").alias("total_sales"),
    )


#: Exact amounts per category and day, from which all totals follow.
DAY_AMOUNTS = StructType(
    [
        StructField("category", StringType()),
        StructField("transaction_date", DateType()),
        StructField("total", DecimalType(38, 6)),
        StructField("records", LongType()),
        StructField("first_seq", LongType()),
        StructField("version", LongType()),
    ]
)


def added_day_amounts(earlier: DataFrame | None, tx: DataFrame) -> DataFrame:
    """``earlier`` amounts per category and UTC day, if any, with those of ``tx`` added.

    ``first_seq`` and ``version`` are the smallest and largest ``seq`` among the ``records``.
    """
    new = tx.select(
        F.col("product_category").alias("category"), utc_date("transaction_date").alias("transaction_date"), as_amount("total_amount").alias("total"),
        F.lit(1).cast("bigint").alias("records"), F.col("seq").alias("first_seq"), F.col("seq").alias("version"),
    )
    sums = [F.sum("total").alias("total"), F.sum("records").alias("records"), F.min("first_seq").alias("first_seq"), F.max("version").alias("version")]
    keys = ["category", "transaction_date"]
    added = new.groupBy(*keys).agg(*sums)
    return added if earlier is None else earlier.unionByName(added).groupBy(*keys).agg(*sums)


def totals_of_day_amounts(amounts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The category, day and month totals of amounts per category and day, as rows of their keyed tables."""
    behind = [F.sum("total").alias("total_sales"), F.max("version").alias("version"), F.sum("records").alias("records")]
    date = F.col("transaction_date")
    return (
        amounts.groupBy("category").agg(F.min_by("transaction_date", "first_seq").alias("transaction_date"), *behind),
        amounts.groupBy("transaction_date").agg(*behind),
        amounts.groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(*behind),
    )
