"""Report jobs over the accepted records of the message log and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import analytics, baskets, closings, forecast, latest, offsets, prices, reconcile, sketches, totals
from kassa.plans.totals import accepted
from kassa.session import materialize
from kassa.sources.tables import read_messages, read_table


def category_share_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_share_per_month(accepted(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.month_over_month_growth(totals.sales_per_category_month(accepted(spark, data_dir)))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_per_category(accepted(spark, data_dir))


def cumulative_sales_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cumulative_sales_in_month(accepted(spark, data_dir))


def refunds_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.refunds_per_month(accepted(spark, data_dir))


def customer_activity_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_activity_per_month(accepted(spark, data_dir))


def dedup_sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.dedup_sales_per_month(latest.latest_transactions(accepted(spark, data_dir)))


def sales_known_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's sales as known at the end of every month since, to explain how closed books changed."""
    return closings.sales_known_at_month_end(accepted(spark, data_dir, "broker_ts"))


def amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.amount_mismatch(accepted(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, threshold_ms: int = analytics.DAY_MILLIS) -> DataFrame:
    return analytics.late_arrivals(accepted(spark, data_dir, "broker_ts"), threshold_ms)


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.resent_transactions(accepted(spark, data_dir))


def approx_distinct_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_per_day(accepted(spark, data_dir))


def approx_amount_quantiles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles_per_category(accepted(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(accepted(spark, data_dir))


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the next four weeks of daily sales.

    The daily series (one row per day) is stored once in the checkpoint
    folder, since the model reads it in several branches.
    """
    return forecast.daily_sales_forecast(materialize(totals.sales_per_day(accepted(spark, data_dir))))


def anomalous_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose sales depart sharply from the trailing four weeks."""
    return forecast.anomalous_sales_days(materialize(totals.sales_per_day(accepted(spark, data_dir))))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, data_dir, ["kafka_partition", "kafka_offset"])
    return offsets.consumer_lag(messages, read_table(spark, data_dir, "consumer_offsets"))


def reconcile_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(spark, data_dir, "stored_day_totals")
    return reconcile.reconcile_day_totals(stored, totals.sales_per_day(accepted(spark, data_dir)))


def compact_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.compact_transactions_table(read_table(spark, data_dir, "tx_store"))


def sales_per_currency_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.sales_per_currency_converted(accepted(spark, data_dir), read_table(spark, data_dir, "exchange_rates"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.product_price_history(accepted(spark, data_dir))


def customers_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.customers_also_bought(accepted(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer, learned from the purchases of all customers."""
    return baskets.recommend_products(materialize(baskets.purchases(accepted(spark, data_dir))))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.customer_retention(accepted(spark, data_dir))
