"""Search-index jobs: encode, scan, reindex, index on top of an existing index, reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import documents as docs
from pyspark.sql.types import StringType, StructField, StructType

from kassa.operators.latest import compact_transactions_table, latest_transactions, transaction_versions
from kassa.plans.totals import accepted
from kassa.schemas import TableLayout
from kassa.session import new_run_dir
from kassa.sinks.keyed_table import KeyedTable
from kassa.sources.tables import read_table

DOCUMENT_LAYOUT = TableLayout(
    "documents",
    StructType([StructField("_index", StringType()), StructField("_id", StringType()), StructField("_source", StringType())]),
    ("_index", "_id"),
)


def document_store(spark: SparkSession, path: str) -> KeyedTable:
    """A document index kept as a keyed table on (_index, _id)."""
    return KeyedTable(spark, path, DOCUMENT_LAYOUT)


def document_versions(tx: DataFrame) -> DataFrame:
    """The latest transactions as documents, with their ``seq`` as ``version``."""
    return docs.encode_documents(transaction_versions(tx), docs.TRANSACTIONS_INDEX, "version")


def index_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_docs")


def open_index(spark: SparkSession, data_dir: str, path: str | None = None) -> KeyedTable:
    """The ``transactions`` index at ``path`` (a fresh folder by default), created once with its stored documents."""
    scanned = docs.scan_index(index_dump(spark, data_dir)).where(F.col("index_name") == docs.TRANSACTIONS_INDEX)
    store = document_store(spark, path or new_run_dir(spark, "index-transactions"))
    store.create_if_absent(docs.reencode_scanned(scanned))
    return store


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.encode_documents(latest_transactions(accepted(spark, data_dir)))


def scan_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.scan_index(index_dump(spark, data_dir))


def reindex_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the transactions index to ``transaction_part1`` with readable dates.

    The destination is rebuilt from the copy, so documents it held before are replaced.
    """
    copied = docs.reindex_date_text(index_dump(spark, data_dir))
    store = document_store(spark, new_run_dir(spark, "index-part1"))
    store.create_if_absent(copied)
    return store.read()


def reindex_date_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the transactions index to ``transaction_part2`` with ISO UTC dates."""
    copied = docs.reindex_date_iso(index_dump(spark, data_dir))
    store = document_store(spark, new_run_dir(spark, "index-part2"))
    store.create_if_absent(copied)
    return store.read()


def index_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the latest version of every decoded transaction on top of the existing ``transactions`` index."""
    return open_index(spark, data_dir).merge(document_versions(accepted(spark, data_dir)))


def reconcile_index_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = compact_transactions_table(read_table(spark, data_dir, "tx_store"))
    scanned = docs.scan_index(index_dump(spark, data_dir)).where(F.col("index_name") == docs.TRANSACTIONS_INDEX)
    return docs.reconcile_index_with_table(table, scanned)


def transaction_date_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted record's time as epoch milliseconds, UTC date, year, month, readable and ISO text."""
    return docs.transaction_date_forms(accepted(spark, data_dir))
