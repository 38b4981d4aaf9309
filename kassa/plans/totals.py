"""Sales totals over the accepted records of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import running, totals
from kassa.operators.decoding import accepted_transactions
from kassa.operators.latest import latest_transactions as _latest
from kassa.sources.tables import read_messages


def accepted(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Accepted transactions of the message log, with ``seq`` and any extra message columns."""
    return accepted_transactions(read_messages(spark, data_dir, ["seq", "value", *extra]), *extra)


def sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_category(accepted(spark, data_dir))


def sales_per_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_category_daily(accepted(spark, data_dir))


def sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_day(accepted(spark, data_dir))


def sales_per_day_last_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_day_last_instant(accepted(spark, data_dir))


def sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_month(accepted(spark, data_dir))


def sales_per_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_category_month(accepted(spark, data_dir))


def sales_per_currency_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_currency_month(accepted(spark, data_dir))


def sales_per_payment_method_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_payment_method_day(accepted(spark, data_dir))


def sales_per_brand_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_brand_category(accepted(spark, data_dir))


def sales_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_customer(accepted(spark, data_dir))


def sales_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.sales_per_product(accepted(spark, data_dir))


def _width(spark: SparkSession, data_dir: str) -> int:
    return running.block_width(read_messages(spark, data_dir, ["seq"]))


def running_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_sales_by_category(accepted(spark, data_dir), width=_width(spark, data_dir))


def running_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_sales_by_day(accepted(spark, data_dir), width=_width(spark, data_dir))


def running_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_sales_by_month(accepted(spark, data_dir), width=_width(spark, data_dir))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(accepted(spark, data_dir))
