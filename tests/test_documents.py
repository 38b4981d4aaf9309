import json

from pyspark.sql import functions as F

from kassa.functions.dates import date_iso, date_text
from kassa.functions.decode import decode_payloads
from kassa.operators import documents as docs
from kassa.operators.decoding import accepted_transactions
from kassa.operators.latest import latest_transactions
from kassa.plans import documents as jobs
from kassa.schemas import COLUMN_NAMES
from tests.golden import golden_messages


def test_golden_date_forms(spark):
    tx = accepted_transactions(golden_messages(spark)).where(F.col("transaction_id") == "t1")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = tx.select(
                F.unix_millis("transaction_date").alias("ms"),
                date_text("transaction_date").alias("text"),
                date_iso("transaction_date").alias("iso"),
            ).first()
            assert (row["ms"], row["text"], row["iso"]) == (1706695200000, "Wed Jan 31 10:00:00 UTC 2024", "2024-01-31T10:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_iso_text_is_utc_across_a_dst_gap(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1710037800000,)], "ms long")
        row = df.select(date_iso(F.timestamp_millis("ms")).alias("iso"), date_text(F.timestamp_millis("ms")).alias("t")).first()
        assert row["iso"] == "2024-03-10T02:30:00"
        assert row["t"] == "Sun Mar 10 02:30:00 UTC 2024"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_documents_round_trip_through_the_decoder(spark, sf001):
    latest = latest_transactions(jobs.accepted(spark, sf001))
    encoded = docs.encode_documents(latest)
    back = decode_payloads(encoded.select(F.lit(0).cast("long").alias("seq"), F.col("_source").cast("binary").alias("value"), "_id"))
    assert back.where("NOT accepted").count() == 0
    left = latest.select(*COLUMN_NAMES).exceptAll(back.select(*COLUMN_NAMES))
    assert left.count() == 0


def test_encoded_source_has_twelve_fields_and_nulls(spark):
    latest = latest_transactions(accepted_transactions(golden_messages(spark)))
    rows = {r["_id"]: json.loads(r["_source"]) for r in docs.encode_documents(latest).collect()}
    assert len(rows) == 6
    assert all(len(v) == 12 for v in rows.values())
    assert rows["t2"]["productBrand"] is None and rows["t2"]["totalAmount"] == 25.0
    assert rows["t1"]["transactionDate"] == 1706695200000


def test_reindex_keeps_every_other_field(spark, sf001):
    dump = jobs.index_dump(spark, sf001)
    src = {r["_id"]: json.loads(r["_source"]) for r in docs.scan_index(dump).where("index_name = 'transactions'").join(
        docs.latest_by_key(dump.where("_index = 'transactions'"), ["_index", "_id"], "_version").withColumnRenamed("_id", "doc_id"),
        "doc_id").select("doc_id", "_source").withColumnRenamed("doc_id", "_id").collect()}
    out = {r["_id"]: json.loads(r["_source"]) for r in jobs.reindex_date_iso(spark, sf001).collect()}
    assert set(out) == set(src)
    for k, new in out.items():
        old = src[k]
        assert set(new) == set(old)
        for f in old:
            if f != "transactionDate" or not isinstance(old[f], int):
                assert new[f] == old[f]
            else:
                assert isinstance(new[f], str) and len(new[f]) == 19 and new[f][10] == "T"


def test_index_replaces_documents_of_new_ids(spark, sf001):
    out = {r["_id"]: r for r in jobs.index_transactions(spark, sf001).collect()}
    new = {r["_id"]: r["_source"] for r in jobs.encode_documents(spark, sf001).collect()}
    assert all(json.loads(out[k]["_source"]) == json.loads(v) for k, v in new.items())
    assert {r["_index"] for r in out.values()} == {"transactions"}


def test_reconcile_marks_both_sides(spark, sf001):
    rows = jobs.reconcile_index_with_table(spark, sf001).collect()
    assert all((r["same_content"] is None) == (not (r["in_table"] and r["in_index"])) for r in rows)
    assert any(r["same_content"] for r in rows) and any(r["same_content"] is False for r in rows)


def test_transaction_date_forms_golden(spark):
    tx = accepted_transactions(golden_messages(spark))
    rows = {r["seq"]: r for r in docs.transaction_date_forms(tx).collect()}
    assert rows[1]["epoch_millis"] == 1706695200000
    assert rows[1]["date_text"] == "Wed Jan 31 10:00:00 UTC 2024"
    assert rows[1]["date_iso"] == "2024-01-31T10:00:00"
    assert (rows[6]["year"], rows[6]["month"], str(rows[6]["date_utc"])) == (2023, 12, "2023-12-31")
    assert rows[5]["date_iso"] == "2024-02-01T01:30:00"
