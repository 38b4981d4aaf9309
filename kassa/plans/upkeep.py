"""Keep stored copies of the transactions right: sync the search index, forget customers who left."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from kassa.operators import documents as docs
from kassa.operators.latest import latest_by_key, transaction_versions
from kassa.plans.documents import DOCUMENT_LAYOUT, document_versions, index_dump
from kassa.plans.targets import existing_rows, upsert_transactions
from kassa.plans.totals import accepted
from kassa.schemas import TRANSACTIONS_TABLE, TableLayout
from kassa.session import materialize, new_run_dir
from kassa.sinks.keyed_table import KeyedTable
from kassa.sinks.search_index import delete_documents, read_documents, write_documents


def sync_search_index(spark: SparkSession, data_dir: str, nodes: str | None = None, table: DataFrame | None = None) -> DataFrame:
    """The requests that bring the ``transactions`` search index into line with the transactions table.

    Only documents that are missing or outdated are sent, and orphans deleted. With the address of a search cluster in ``nodes``, its
    index is compared and the requests are sent there; without one, the stored dump of the index is compared and nothing is sent.
    ``table`` holds the transactions; by default they are the stored ones with all messages upserted.
    """
    table = upsert_transactions(spark, data_dir) if table is None else table
    index = read_documents(spark, nodes, docs.TRANSACTIONS_INDEX) if nodes else index_dump(spark, data_dir)
    requests = docs.index_requests(table, docs.scan_index(index.where(F.col("_index") == docs.TRANSACTIONS_INDEX)))
    if nodes:
        requests = materialize(requests)  # once sent, they could no longer be found
        write_documents(requests.where("action = 'index'"), nodes)
        delete_documents(requests.where("action = 'delete'"), nodes)
    return requests


def _with_erased(layout: TableLayout) -> TableLayout:
    return TableLayout(layout.name, StructType([*layout.schema.fields, StructField("erased", BooleanType())]), layout.key)


def _forget(table: KeyedTable, customer: Column, kept: DataFrame, column: str, without: Column) -> DataFrame:
    """Store ``table`` with ``column`` replaced by ``without`` where its ``customer`` is not ``kept``."""
    rows = table.rows().withColumn("_customer", customer).join(kept.select(F.col("customer_id").alias("_customer"), F.lit(True).alias("_kept")), "_customer", "left")
    erased = F.col("_customer").isNotNull() & F.col("_kept").isNull()
    return table.replace(rows.withColumn("erased", erased).withColumn(column, F.when(F.col("erased"), without).otherwise(F.col(column))))


def forget_inactive_customers(spark: SparkSession, data_dir: str, since: date = date(2024, 1, 1), folder: str | None = None) -> DataFrame:
    """Erase the ids of customers without a purchase on or after ``since`` (UTC) from the transactions table and all search indexes.

    Nothing else in a record changes, so all sales stay. Returns every stored record with the customer id that it still holds and whether
    this run ``erased`` one; the tables keep that mark.

    ``folder`` keeps the table and the indexes for the next run. Their earlier snapshots still hold the ids
    until the owner of the folder removes them.
    """
    folder = folder or new_run_dir(spark, "forget")
    transactions = KeyedTable(spark, f"{folder}/transactions", _with_erased(TRANSACTIONS_TABLE))
    documents = KeyedTable(spark, f"{folder}/indexes", _with_erased(DOCUMENT_LAYOUT))
    no = F.lit(False)
    if not documents.exists():
        messages = materialize(transaction_versions(accepted(spark, data_dir)))
        transactions.create_if_absent(existing_rows(spark, data_dir, TRANSACTIONS_TABLE).withColumn("erased", no))
        transactions.merge(messages.withColumn("erased", no))
        dump = index_dump(spark, data_dir)
        own = F.col("_index") == docs.TRANSACTIONS_INDEX
        stored = docs.reencode_scanned(docs.scan_index(dump.where(own))).unionByName(
            latest_by_key(dump.where(~own), ["_index", "_id"], "_version").select(*docs.DOCUMENT_COLUMNS)
        )
        new = document_versions(messages.withColumnRenamed("version", "seq"))
        found = stored.withColumn("version", F.lit(None).cast("bigint")).unionByName(new)
        documents.create_if_absent(latest_by_key(found, DOCUMENT_LAYOUT.key, "version").withColumn("erased", no))

    first = F.lit(datetime(since.year, since.month, since.day, tzinfo=timezone.utc))
    kept = materialize(transactions.read().where((F.col("transaction_date") >= first) & F.col("customer_id").isNotNull()).select("customer_id").distinct())
    table = _forget(transactions, F.col("customer_id"), kept, "customer_id", F.lit(None).cast("string"))
    indexes = _forget(documents, docs.customer_of("_source"), kept, "_source", docs.without_customer("_source"))
    return table.select(F.lit("table").alias("store"), F.col("transaction_id").alias("record_id"), "customer_id", "erased").unionByName(
        indexes.select(F.concat(F.lit("index/"), "_index").alias("store"), F.col("_id").alias("record_id"), docs.customer_of("_source").alias("customer_id"), "erased")
    )
