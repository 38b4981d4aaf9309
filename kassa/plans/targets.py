"""Jobs that write the keyed target tables and return what the tables hold afterwards.

The four targets (transactions and the category, day and month totals) are
keyed Parquet tables. Each job first creates its target when absent, holding
the rows the store already had, then merges its new result into the next snapshot
of the table and reads it back. Given the path of a table, a job goes on from what
that table holds; ``KeyedTable.folder`` names the merged rows for other readers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from kassa.operators import totals
from kassa.operators.latest import compact_transactions_table, transaction_versions
from kassa.plans.totals import accepted
from kassa.schemas import (
    CATEGORY_TOTALS_TABLE,
    COLUMN_NAMES,
    DAY_TOTALS_TABLE,
    MONTH_TOTALS_TABLE,
    TARGET_TABLES,
    TRANSACTIONS_TABLE,
    TableLayout,
)
from kassa.session import new_run_dir
from kassa.sinks.keyed_table import KeyedTable
from kassa.sources.tables import read_table

STORED_TABLE_OF = {
    CATEGORY_TOTALS_TABLE.name: "stored_category_totals",
    DAY_TOTALS_TABLE.name: "stored_day_totals",
    MONTH_TOTALS_TABLE.name: "stored_month_totals",
}


def existing_rows(spark: SparkSession, data_dir: str, layout: TableLayout) -> DataFrame:
    """The rows a target already holds in the store."""
    if layout.name == TRANSACTIONS_TABLE.name:
        return compact_transactions_table(read_table(spark, data_dir, "tx_store")).select(*COLUMN_NAMES)
    return read_table(spark, data_dir, STORED_TABLE_OF[layout.name]).select(*layout.columns)


# Files per write of a totals table: one row per category, day or
# month fits in a few files at any data volume.
TOTALS_FILES = 4


def open_target(spark: SparkSession, data_dir: str, layout: TableLayout, path: str | None = None) -> KeyedTable:
    """The target table at ``path`` (a fresh folder by default), created once with its stored rows."""
    max_files = None if layout.name == TRANSACTIONS_TABLE.name else TOTALS_FILES
    table = KeyedTable(spark, path or new_run_dir(spark, layout.name), layout, max_files)
    table.create_if_absent(existing_rows(spark, data_dir, layout))
    return table


def _upsert_job(layout: TableLayout, compute: Callable[[DataFrame], DataFrame]):
    def job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
        return open_target(spark, data_dir, layout, path).merge(compute(accepted(spark, data_dir)))

    return job


upsert_transactions = _upsert_job(TRANSACTIONS_TABLE, transaction_versions)
upsert_transactions.__doc__ = """Merge the latest version of every transaction into the transactions table, replacing all columns."""
upsert_sales_per_category = _upsert_job(CATEGORY_TOTALS_TABLE, partial(totals.sales_per_category, tracked=True))
upsert_sales_per_category.__doc__ = """Upsert the category totals by (first-arrival date, category)."""
upsert_sales_per_day = _upsert_job(DAY_TOTALS_TABLE, partial(totals.sales_per_day, tracked=True))
upsert_sales_per_day.__doc__ = """Upsert true daily totals by date."""
upsert_sales_per_day_as_coded = _upsert_job(DAY_TOTALS_TABLE, partial(totals.sales_per_day_last_instant, tracked=True))
upsert_sales_per_day_as_coded.__doc__ = """Upsert last-written-instant daily figures by date, as a millisecond-keyed sink leaves them."""
upsert_sales_per_month = _upsert_job(MONTH_TOTALS_TABLE, partial(totals.sales_per_month, tracked=True))
upsert_sales_per_month.__doc__ = """Upsert monthly totals by (year, month)."""

LAYOUT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("in_key", BooleanType()),
    ]
)


def ensure_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the four keyed targets once, keeping rows they already hold, and return their layout.

    Running it again on the same ``root`` creates nothing and changes no row.
    The layout is read back from the created tables.
    """
    root = root or new_run_dir(spark, "targets")
    rows = []
    for layout in TARGET_TABLES:
        table = open_target(spark, data_dir, layout, f"{root}/{layout.name}")
        table.create_if_absent()
        stored = spark.read.parquet(table.folder).select(*layout.columns).schema
        for pos, field in enumerate(stored.fields, start=1):
            rows.append((layout.name, pos, field.name, field.dataType.simpleString(), field.name in layout.key))
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def scan_table(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Current content of one keyed target (``transactions``, ``sales_per_category``,
    ``sales_per_day`` or ``sales_per_month``) stored under ``root``."""
    layouts = {t.name: t for t in TARGET_TABLES}
    if table_name not in layouts:
        raise ValueError(f"unknown table {table_name!r}; expected one of {sorted(layouts)}")
    return KeyedTable(spark, f"{root.rstrip('/')}/{table_name}", layouts[table_name]).read()
