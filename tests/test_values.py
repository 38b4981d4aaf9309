"""Reports, index scans and streams, compared value by value with plain Python."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from kassa.plans import decoding, documents, reports, targets, totals
from kassa.sinks.search_index import document_fields
from kassa.streaming import jobs
from tests import brute_force

OTHER_FIELDS = [f for f in brute_force.FIELDS if f != "transactionId"]


@pytest.fixture(scope="module")
def records(sf001):
    return brute_force.accepted_records(sf001)


def at(ms):
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def day(record):
    return at(record["transactionDate"]).date()


def rows(df):
    """The rows with instants as zone-less UTC times."""
    utc = lambda x: x.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(x, datetime) else x
    return Counter(tuple(map(utc, r)) for r in df.collect())


def sums(records, key):
    amounts = defaultdict(list)
    for r in records:
        amounts[key(r)].append(r["totalAmount"])
    return {k: (len(v), brute_force.exact_sum(v)) for k, v in amounts.items()}


def test_reject_rates(spark, sf001, records):
    seen, good = Counter(), Counter(r["broker_ts"].date() for r in records)
    seen.update(ts.date() for ts in pq.read_table(f"{sf001}/tx_messages.parquet")["broker_ts"].to_pylist())
    want = Counter((d, n, n - good[d], (n - good[d]) / n) for d, n in seen.items())
    assert rows(decoding.daily_reject_rates(spark, sf001)) == want


def test_breakdowns(spark, sf001, records):
    per_method = sums(records, lambda r: (day(r), r["paymentMethod"]))
    assert rows(totals.sales_per_payment_method_day(spark, sf001)) == Counter((*k, *v) for k, v in per_method.items())
    per_category = sums(records, lambda r: (day(r).year, day(r).month, r["productCategory"]))
    assert rows(totals.sales_per_category_month(spark, sf001)) == Counter((*k, *v) for k, v in per_category.items())


def test_running_sales_by_day(spark, sf001, records):
    so_far, want = defaultdict(Decimal), Counter()
    for r in records:
        so_far[day(r)] += Decimal(repr(r["totalAmount"])).quantize(Decimal("0.000001"))
        want[r["seq"], day(r), float(so_far[day(r)])] += 1
    assert rows(totals.running_sales_by_day(spark, sf001)) == want


def test_records_that_stand_out(spark, sf001, records):
    want = Counter()
    for r in records:
        expected = r["productPrice"] * r["productQuantity"]
        if abs(r["totalAmount"] - expected) > 0.005:
            want[r["seq"], r["transactionId"], expected, r["totalAmount"], r["totalAmount"] - expected] += 1
    assert rows(reports.amount_mismatch(spark, sf001)) == want
    late = Counter()
    for r in records:
        delay = (r["broker_ts"].replace(tzinfo=None) - at(r["transactionDate"])) // timedelta(milliseconds=1)
        if delay > 86_400_000:
            late[r["seq"], r["transactionId"], at(r["transactionDate"]), r["broker_ts"].replace(tzinfo=None), delay] += 1
    assert late and rows(reports.late_arrivals(spark, sf001)) == late


def test_resent_transactions(spark, sf001, records):
    sent = defaultdict(list)
    for r in records:
        sent[r["transactionId"]].append(r)
    want = Counter()
    for name, versions in sent.items():
        different = len({tuple(r[f] for f in OTHER_FIELDS) for r in versions})
        if len(versions) > 1:
            want[name, len(versions), versions[0]["seq"], versions[-1]["seq"], different, different > 1] += 1
    assert {k[-1] for k in want} == {True, False}
    assert rows(reports.resent_transactions(spark, sf001)) == want


def test_reconciled_days(spark, sf001, records):
    stored = {r["transaction_date"]: r["total_sales"] for r in pq.read_table(f"{sf001}/stored_day_totals.parquet").to_pylist()}
    computed = {k: v for k, (_, v) in sums(records, day).items()}
    got = {r[0]: tuple(r[1:]) for r in reports.reconcile_day_totals(spark, sf001).collect()}
    assert set(got) == set(stored) | set(computed)
    for d, (old, new, difference, status) in got.items():
        assert (old, new) == (stored.get(d), computed.get(d))
        if old is None or new is None:
            assert (difference, status) == (None, "only_computed" if old is None else "only_stored")
        else:
            assert difference == new - old and status == ("match" if abs(new - old) <= 0.005 else "differs")


@pytest.fixture(scope="module")
def stored_documents(sf001):
    """The newest version of every document of the index dump."""
    newest = {}
    for r in pq.read_table(f"{sf001}/index_docs.parquet").to_pylist():
        key = r["_index"], r["_id"]
        if key not in newest or r["_version"] > newest[key][0]:
            newest[key] = r["_version"], json.loads(r["_source"])
    return newest


def test_scanned_documents(spark, sf001, stored_documents):
    found = {(r["index_name"], r["doc_id"]): r for r in documents.scan_index(spark, sf001).collect()}
    assert set(found) == set(stored_documents)
    order = ["transactionId", "productId", "productName", "productCategory", "productPrice", "productQuantity", "productBrand", "totalAmount", "currency", "customerId", "transactionDate", "paymentMethod"]
    for key, (version, source) in stored_documents.items():
        values = [source.get(f) for f in order]
        values[10] = None if values[10] is None else str(values[10])
        assert list(found[key][2:]) == [version, *values]


def test_reindexed_documents_have_readable_dates(spark, sf001, stored_documents):
    found = {r["_id"]: json.loads(r["_source"]) for r in documents.reindex_date_text(spark, sf001).collect()}
    sources = {name: source for (index, name), (_, source) in stored_documents.items() if index == "transactions"}
    assert set(found) == set(sources)
    for name, source in sources.items():
        if isinstance(source.get("transactionDate"), int):
            source = {**source, "transactionDate": at(source["transactionDate"]).strftime("%a %b %d %H:%M:%S UTC %Y")}
        assert found[name] == source


def test_indexed_documents_of_old_and_new_transactions(spark, sf0001):
    want = {}
    for r in pq.read_table(f"{sf0001}/index_docs.parquet").to_pylist():
        if r["_index"] == "transactions" and r["_version"] >= want.get(r["_id"], (0,))[0]:
            want[r["_id"]] = r["_version"], {**dict.fromkeys(brute_force.FIELDS), **json.loads(r["_source"])}
    want = {name: source for name, (_, source) in want.items()}
    for r in brute_force.latest_records(brute_force.accepted_records(sf0001)):
        want[r["transactionId"]] = {f: r[f] for f in brute_force.FIELDS}
    for job in (documents.index_transactions, jobs.stream_index_documents):
        assert {r["_id"]: json.loads(r["_source"]) for r in job(spark, sf0001).collect()} == want


def test_a_live_index_gets_one_column_for_each_field(spark):
    docs = spark.createDataFrame([("transactions", "a", '{"transactionId":"a","totalAmount":2.5,"productQuantity":3,"transactionDate":1706695200123,"currency":null}')], "_index string, _id string, _source string")
    sent = document_fields(docs)
    assert sent.columns[:2] == ["index_name", "doc_id"] and sorted(sent.columns[2:]) == sorted(brute_force.FIELDS)
    row = sent.first()
    assert (row["doc_id"], row["totalAmount"], row["productQuantity"], row["transactionDate"], row["currency"]) == ("a", 2.5, 3, "1706695200123", None)


def test_published_changes_and_previews(spark, sf0001):
    months = {tuple(r[:2]): r[2] for r in totals.sales_per_month(spark, sf0001).collect()}
    changes = sorted(map(tuple, jobs.stream_update_changes(spark, sf0001, jobs.StreamRun(spark, sf0001, batch_rows=150)).collect()))
    assert {(year, month): total for _, year, month, total in changes} == months
    assert len({batch for batch, *_ in changes}) > 1 and len(changes) > len(months)
    want = {(r["seq"], r["transactionId"], r["totalAmount"]) for r in brute_force.accepted_records(sf0001)}
    shown = jobs.stream_console_preview(spark, sf0001, show=False).select("seq", "transaction_id", "total_amount")
    assert {tuple(r) for r in shown.collect()} == want
    assert rows(jobs.stream_day_totals(spark, sf0001)) == rows(targets.upsert_sales_per_day(spark, sf0001))
    assert all(isinstance(r[0], date) for r in targets.upsert_sales_per_day(spark, sf0001).collect())
