"""Write documents to, and read them from, a live search cluster.

A thin adapter around the elasticsearch-hadoop Spark connector, which must be
on the classpath (``org.elasticsearch.spark.sql``). Documents are addressed by
``_id``, so writing a document again replaces it and a repeated delivery
changes nothing. Offline, the same documents are kept as a keyed table (see
``kassa.plans.documents.document_store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.schemas import PAYLOAD_NAMES

CONNECTOR = "org.elasticsearch.spark.sql"


def document_fields(docs: DataFrame) -> DataFrame:
    """``(index_name, doc_id, ...)``: documents (``_index, _id, _source``) as one column for each field to be indexed.

    The connector builds a document from columns, and names that start with an underscore are reserved
    there. Dates are sent as text, epoch milliseconds too; the index's date mapping reads both.
    """
    types = {"transactionDate": "string", "productQuantity": "int", "productPrice": "double", "totalAmount": "double"}
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in PAYLOAD_NAMES)
    return docs.select(F.col("_index").alias("index_name"), F.col("_id").alias("doc_id"), F.from_json("_source", schema).alias("d")).select(
        "index_name", "doc_id", "d.*"
    )


def _send(rows: DataFrame, nodes: str, operation: str, bulk_actions: int, options: dict[str, str]) -> None:
    writer = (
        rows.write.format(CONNECTOR)
        .option("es.nodes", nodes)
        .option("es.resource", "{index_name}")
        .option("es.mapping.id", "doc_id")
        .option("es.mapping.exclude", "index_name,doc_id")
        .option("es.spark.dataframe.write.null", "true")
        .option("es.write.operation", operation)
        .option("es.batch.size.entries", str(bulk_actions))
    )
    writer.options(**options).mode("append").save()


def write_documents(docs: DataFrame, nodes: str, bulk_actions: int = 1000, **options: str) -> None:
    """Index ``docs`` (``_index, _id, _source``) by id, each in the index it names."""
    _send(document_fields(docs), nodes, "index", bulk_actions, options)


def delete_documents(docs: DataFrame, nodes: str, bulk_actions: int = 1000, **options: str) -> None:
    """Delete the documents with the ids of ``docs`` (``_index, _id``), each from the index it names."""
    _send(docs.select(F.col("_index").alias("index_name"), F.col("_id").alias("doc_id")), nodes, "delete", bulk_actions, options)


def read_documents(spark: SparkSession, nodes: str, index: str, **options: str) -> DataFrame:
    """All documents of ``index`` as ``_index, _id, _version, _source`` rows (a search with no condition)."""
    reader = (
        spark.read.format(CONNECTOR)
        .option("es.nodes", nodes)
        .option("es.read.metadata", "true")
        .option("es.read.metadata.version", "true")
        .option("es.output.json", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load(index)
    return raw.select(
        F.lit(index).alias("_index"),
        F.col("_metadata._id").alias("_id"),
        F.col("_metadata._version").cast("bigint").alias("_version"),
        F.col("value").alias("_source"),
    )
