"""Search documents: encode transactions, read an index dump, reindex with reformatted dates.

A document is ``(_index, _id, _source)``; ``_source`` is compact camelCase
JSON of one transaction whose date is epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.dates import date_iso, date_text, epoch_millis, utc_date, utc_month, utc_year
from kassa.functions.decode import PAYLOAD_TEXT_SCHEMA, number_millis
from kassa.operators.latest import latest_by_key
from kassa.schemas import TRANSACTION_FIELDS

TRANSACTIONS_INDEX = "transactions"
TEXT_DATE_INDEX = "transaction_part1"
ISO_DATE_INDEX = "transaction_part2"
DOCUMENT_COLUMNS = ["_index", "_id", "_source"]


def source_json(fields: dict[str, Column]) -> Column:
    """Compact JSON of the twelve camelCase fields, null values written as JSON null."""
    return F.to_json(
        F.struct(*[fields[p].alias(p) for p, _, _ in TRANSACTION_FIELDS]), {"ignoreNullFields": "false"}
    )


def encode_documents(latest: DataFrame, index: str = TRANSACTIONS_INDEX, *extra: str) -> DataFrame:
    """One document per transaction row, keyed by its id, with the date in epoch milliseconds; ``extra`` columns stay."""
    fields = {p: F.col(c) for p, c, _ in TRANSACTION_FIELDS}
    fields["transactionDate"] = epoch_millis("transaction_date")
    return latest.select(
        F.lit(index).alias("_index"), F.col("transaction_id").alias("_id"), source_json(fields).alias("_source"), *extra
    )


def scan_index(index_docs: DataFrame) -> DataFrame:
    """Every document of an index dump as typed columns, as an unconditioned search returns them.

    One row per (index, id) from its highest version; repeated dump rows
    collapse. ``transaction_date_raw`` keeps the date as written.
    """
    latest = latest_by_key(index_docs.select("_index", "_id", "_version", "_source"), ["_index", "_id"], "_version")
    parsed = latest.select(
        "_index", "_id", "_version", F.from_json("_source", PAYLOAD_TEXT_SCHEMA, {"mode": "PERMISSIVE"}).alias("d")
    )
    cols = []
    for p, c, t in TRANSACTION_FIELDS:
        v = F.col(f"d.`{p}`")
        if c == "transaction_date":
            cols.append(v.alias("transaction_date_raw"))
        elif c == "product_quantity":
            cols.append(v.try_cast("double").try_cast("int").alias(c))
        elif c in ("product_price", "total_amount"):
            cols.append(v.try_cast("double").alias(c))
        else:
            cols.append(v.alias(c))
    return parsed.select(
        F.col("_index").alias("index_name"), F.col("_id").alias("doc_id"), F.col("_version").alias("version"), *cols
    )


def reencode_scanned(scanned: DataFrame, index: str = TRANSACTIONS_INDEX) -> DataFrame:
    """Documents rebuilt from scanned typed columns; a missing field becomes JSON null."""
    fields = {p: F.col(c) for p, c, _ in TRANSACTION_FIELDS if c != "transaction_date"}
    fields["transactionDate"] = number_millis(F.col("transaction_date_raw"))
    return scanned.select(F.lit(index).alias("_index"), F.col("doc_id").alias("_id"), source_json(fields).alias("_source"))


# The top-level date member of a flat document written with a numeric value.
_NUMERIC_DATE_MEMBER = r'([{,]\s*"transactionDate"\s*:\s*)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)(\s*[,}])'


def reindex_dates(
    docs: DataFrame, dest_index: str, render: Callable[[Column], Column], source_index: str = TRANSACTIONS_INDEX
) -> DataFrame:
    """Copy the documents of ``source_index`` to ``dest_index`` with the date rewritten.

    ``docs`` is an index dump (``_index, _id, _version, _source``); the latest
    version of each document is copied. ``render`` turns the date's instant
    into the new text. Only the numeric date member changes; every other byte
    of the document stays as it was, and a document without a numeric date is
    copied unchanged.
    """
    latest = latest_by_key(
        docs.where(F.col("_index") == source_index).select("_index", "_id", "_version", "_source"),
        ["_index", "_id"],
        "_version",
    )
    ms = number_millis(F.regexp_extract("_source", _NUMERIC_DATE_MEMBER, 2))
    rendered = render(F.timestamp_millis(ms))
    replacement = F.concat(F.lit("$1\""), rendered, F.lit("\"$3"))
    new_source = F.when(ms.isNotNull(), F.regexp_replace("_source", F.lit(_NUMERIC_DATE_MEMBER), replacement)).otherwise(
        F.col("_source")
    )
    return latest.select(F.lit(dest_index).alias("_index"), "_id", new_source.alias("_source"))


def reindex_date_text(docs: DataFrame) -> DataFrame:
    """Copy ``transactions`` to ``transaction_part1`` with readable UTC date text."""
    return reindex_dates(docs, TEXT_DATE_INDEX, date_text)


def reindex_date_iso(docs: DataFrame) -> DataFrame:
    """Copy ``transactions`` to ``transaction_part2`` with ISO UTC date text."""
    return reindex_dates(docs, ISO_DATE_INDEX, date_iso)


def _side_by_side(table: DataFrame, scanned: DataFrame) -> DataFrame:
    """Table rows (``t_`` columns) beside documents (``i_`` columns) of the same id, and whether they hold the ``same``."""
    t = table.select(
        F.col("transaction_id").alias("_tid"),
        *[F.col(c).alias(f"t_{c}") for _, c, _ in TRANSACTION_FIELDS if c != "transaction_date"],
        epoch_millis("transaction_date").alias("t_transaction_date"),
        F.lit(True).alias("in_table"),
    )
    i = scanned.select(
        F.col("doc_id").alias("_iid"),
        *[F.col(c).alias(f"i_{c}") for _, c, _ in TRANSACTION_FIELDS if c != "transaction_date"],
        number_millis(F.col("transaction_date_raw")).alias("i_transaction_date"),
        F.lit(True).alias("in_index"),
    )
    same = F.lit(True)
    for _, c, _ in TRANSACTION_FIELDS:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"i_{c}"))
    both = F.col("in_table").isNotNull() & F.col("in_index").isNotNull()
    return t.join(i, t["_tid"] == i["_iid"], "full_outer").withColumn("same", F.when(both, same))


def reconcile_index_with_table(table: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per transaction id on either side: where it is and whether both copies agree.

    ``table`` holds the transactions table's current rows; ``scanned`` the
    typed documents of the ``transactions`` index. Strings compare exactly,
    numbers by value, the date as epoch milliseconds; nulls equal nulls and a
    missing field counts as null.
    """
    return _side_by_side(table, scanned).select(
        F.coalesce("_tid", "_iid").alias("transaction_id"),
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
        F.coalesce("in_index", F.lit(False)).alias("in_index"),
        F.col("same").alias("same_content"),
    )


def index_requests(table: DataFrame, scanned: DataFrame) -> DataFrame:
    """What an index needs to hold exactly the rows of ``table``: ``(action, _index, _id, _source)``.

    ``index`` sends a document that is absent or differs, ``delete`` removes one that the table lacks. Both sides are compared as in
    ``reconcile_index_with_table``.
    """
    orphan = F.col("in_table").isNull()
    source = source_json({p: F.col(f"t_{c}") for p, c, _ in TRANSACTION_FIELDS})
    return _side_by_side(table, scanned).where(~F.coalesce("same", F.lit(False))).select(
        F.when(orphan, "delete").otherwise("index").alias("action"),
        F.lit(TRANSACTIONS_INDEX).alias("_index"),
        F.coalesce("_tid", "_iid").alias("_id"),
        F.when(~orphan, source).alias("_source"),
    )


# The top-level customer member of a flat document: its name, then its value.
_CUSTOMER_MEMBER = r'([{,]\s*"customerId"\s*:\s*)("(?:[^"\\]|\\.)*+"|[^"\s,}][^,}]*)'


def customer_of(source: Column | str) -> Column:
    """The customer id in a document."""
    return F.from_json(source, "customerId string")["customerId"]


def without_customer(source: Column | str) -> Column:
    """A document with its customer id set to null and every other byte as it was."""
    return F.regexp_replace(source, _CUSTOMER_MEMBER, "$1null")


def transaction_date_forms(tx: DataFrame) -> DataFrame:
    """Each record's time in every form the targets use: epoch milliseconds, UTC date, year and month, readable and ISO text."""
    return tx.select(
        "seq",
        epoch_millis("transaction_date").alias("epoch_millis"),
        utc_date("transaction_date").alias("date_utc"),
        utc_year("transaction_date").alias("year"),
        utc_month("transaction_date").alias("month"),
        date_text("transaction_date").alias("date_text"),
        date_iso("transaction_date").alias("date_iso"),
    )
