"""Write the tables behind a sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from kassa.operators import mart
from kassa.operators.latest import latest_transactions
from kassa.plans.totals import accepted
from kassa.schemas import TableLayout
from kassa.session import materialize, new_run_dir
from kassa.sinks.keyed_table import KeyedTable
from kassa.sources.tables import read_table

SALES = TableLayout(
    "sales",
    StructType(
        [
            StructField("transaction_id", StringType()),
            StructField("sales_date", DateType()),
            *[StructField(name, StringType()) for name in ("product_id", "customer_id", "category", "currency")],
            StructField("units", IntegerType()),
            StructField("sales", DoubleType()),
            StructField("sales_usd", DoubleType()),
        ]
    ),
    ("transaction_id",),
)
PRODUCTS = TableLayout(
    "products", StructType([StructField(name, StringType()) for name in ("product_id", "product_name", "product_brand")]), ("product_id",)
)
CUSTOMERS = TableLayout(
    "customers",
    StructType([StructField("customer_id", StringType()), StructField("first_purchase", TimestampType()), StructField("last_purchase", TimestampType())]),
    ("customer_id",),
)


def build_sales_mart(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the sales, product and customer tables of a dashboard to ``folder``; returns the sales.

    Each transaction counts once, in its last version. Every product and customer id among the sales is found exactly once in its own
    table. Building the mart again replaces the content of all three.
    """
    folder = folder or new_run_dir(spark, "mart")
    latest = materialize(latest_transactions(accepted(spark, data_dir)))
    lookups = new_run_dir(spark, "mart-lookups")
    mart.category_names(latest).write.parquet(f"{lookups}/categories")
    mart.daily_rates(latest, read_table(spark, data_dir, "exchange_rates")).write.parquet(f"{lookups}/rates")
    KeyedTable(spark, f"{folder}/products", PRODUCTS).replace(mart.products(latest))
    KeyedTable(spark, f"{folder}/customers", CUSTOMERS).replace(mart.customers(latest))
    sales = mart.sales(latest, spark.read.parquet(f"{lookups}/categories"), spark.read.parquet(f"{lookups}/rates"))
    return KeyedTable(spark, f"{folder}/sales", SALES).replace(sales)
