"""The sales mart, closed books, payment alerts and the upkeep of stored copies, compared with plain Python."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kassa.operators import closings, documents, payments
from kassa.plans import documents as index_jobs
from kassa.plans import mart, reports, targets, upkeep
from kassa.sinks.keyed_table import KeyedTable
from kassa.streaming import alerts, jobs
from tests import brute_force


@pytest.fixture(scope="module")
def records(sf001):
    return brute_force.accepted_records(sf001)


def time_of(record):
    return datetime(1970, 1, 1) + timedelta(milliseconds=record["transactionDate"])


def month_of(at):
    return date(at.year, at.month, 1)


def naive(value):
    return value.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(value, datetime) else value


def sales_at_closings(records):
    """``records`` as (id, seq, arrival, time, amount)."""
    want = {}
    for closing in {month_of(r[2]) for r in records}:
        known = {}
        for r in sorted(records, key=lambda r: r[1]):
            if month_of(r[2]) <= closing:
                known[r[0]] = r
        for month in {month_of(r[3]) for r in known.values()}:
            amounts = [r[4] for r in known.values() if month_of(r[3]) == month]
            want[closing, month] = (len(amounts), brute_force.exact_sum(amounts))
    return want


def test_sales_known_at_month_end(spark, sf001, records):
    want = sales_at_closings([(r["transactionId"], r["seq"], r["broker_ts"], time_of(r), r["totalAmount"]) for r in records])
    rows = reports.sales_known_at_month_end(spark, sf001).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
    last = max(r[0] for r in rows)
    now = {date(r["year"], r["month"], 1): r["total_sales"] for r in reports.dedup_sales_per_month(spark, sf001).collect()}
    assert {r[1]: r[3] for r in rows if r[0] == last} == now


def test_closings_with_moved_and_overtaken_records(spark):
    at = lambda month: datetime(2024, month, 15)
    rows = [
        ("moved", 1, at(1), at(1), 10.0),
        ("moved", 5, at(3), at(2), 20.0),
        ("overtaken", 9, at(2), at(2), 7.0),
        ("overtaken", 2, at(4), at(1), 1.0),  # older, but arrives last: changes nothing, though April is closed
        ("twice", 3, at(1), at(1), 5.0),
        ("twice", 4, at(1), at(1), -5.0),
    ]
    tx = spark.createDataFrame(rows, "transaction_id string, seq long, broker_ts timestamp, transaction_date timestamp, total_amount double")
    got = {tuple(r[:2]): tuple(r[2:]) for r in closings.sales_known_at_month_end(tx).collect()}
    assert got == sales_at_closings(rows) and (date(2024, 4, 1), date(2024, 2, 1)) in got


def test_sales_mart(spark, sf001, records, tmp_path):
    latest = brute_force.latest_records(records)
    spellings = defaultdict(Counter)
    for r in latest:
        name = r["productCategory"].strip(" ")
        spellings[name.lower()][name] += 1
    names = {key: min(found, key=lambda name: (-found[name], name)) for key, found in spellings.items()}
    assert any(len(found) > 1 for found in spellings.values())
    rates = defaultdict(dict)
    for r in pq.read_table(f"{sf001}/exchange_rates.parquet").to_pylist():
        rates[r["currency"]][r["rate_date"]] = r["usd_rate"]

    got = {r["transaction_id"]: r for r in mart.build_sales_mart(spark, sf001, str(tmp_path)).collect()}
    assert len(got) == len(latest)
    for r in latest:
        row, day, code = got[r["transactionId"]], time_of(r).date(), r["currency"] and r["currency"].upper()
        category = names[r["productCategory"].strip(" ").lower()]
        assert tuple(row)[1:8] == (day, r["productId"], r["customerId"], category, code, r["productQuantity"], r["totalAmount"])
        known = [d for d in rates[code] if d <= day]
        rate = 1.0 if code == "USD" else rates[code][max(known)] if known else None
        assert row["sales_usd"] == (None if rate is None else pytest.approx(r["totalAmount"] * rate))

    products, customers = {}, defaultdict(list)
    for r in sorted(latest, key=lambda r: r["seq"]):
        products[r["productId"]] = (r["productName"], r["productBrand"])
        customers[r["customerId"]].append(time_of(r))
    products.pop(None, None), customers.pop(None, None)
    stored = lambda layout: [tuple(map(naive, r)) for r in KeyedTable(spark, f"{tmp_path}/{layout.name}", layout).read().collect()]
    assert sorted(stored(mart.PRODUCTS)) == sorted((k, *v) for k, v in products.items())
    assert sorted(stored(mart.CUSTOMERS)) == sorted((k, min(v), max(v)) for k, v in customers.items())


def test_requests_bring_the_index_into_line(spark, sf001):
    table = targets.upsert_transactions(spark, sf001)
    rows = {r["_id"]: json.loads(r["_source"]) for r in documents.encode_documents(table).collect()}
    held = {}
    for r in sorted(pq.read_table(f"{sf001}/index_docs.parquet").to_pylist(), key=lambda r: r["_version"]):
        if r["_index"] == "transactions":
            held[r["_id"]] = {name: json.loads(r["_source"]).get(name) for name in brute_force.FIELDS}
    want = {name: ("index", row) for name, row in rows.items() if held.get(name) != row}
    want |= {name: ("delete", None) for name in held.keys() - rows.keys()}
    requests = upkeep.sync_search_index(spark, sf001, table=table)
    found = requests.collect()
    assert {r["_id"]: (r["action"], r["_source"] and json.loads(r["_source"])) for r in found} == want and len(found) == len(want)
    assert Counter(r["action"] for r in found).keys() == {"index", "delete"} and held.keys() & rows.keys() - want.keys()

    # An index that took the requests needs no more of them.
    newer = requests.where("action = 'index'").select("_index", "_id", F.lit(10**6).cast("bigint").alias("_version"), "_source")
    left = index_jobs.index_dump(spark, sf001).where("_index = 'transactions'").join(requests.where("action = 'delete'"), "_id", "left_anti")
    assert documents.index_requests(table, documents.scan_index(left.unionByName(newer))).isEmpty()


def test_inactive_customers_are_forgotten_everywhere(spark, sf001, tmp_path):
    table = {r["transaction_id"]: r for r in targets.upsert_transactions(spark, sf001).collect()}
    docs = {("index/transactions", r["_id"]): json.loads(r["_source"]) for r in index_jobs.index_transactions(spark, sf001).collect()}
    for r in sorted(pq.read_table(f"{sf001}/index_docs.parquet").to_pylist(), key=lambda r: r["_version"]):
        if r["_index"] != "transactions":
            docs[f"index/{r['_index']}", r["_id"]] = json.loads(r["_source"])
    active = {r["customer_id"] for r in table.values() if r["transaction_date"] and naive(r["transaction_date"].astimezone()) >= datetime(2024, 7, 1)}
    held = {("table", name): r["customer_id"] for name, r in table.items()} | {key: doc.get("customerId") for key, doc in docs.items()}
    want = {key: (who if who in active else None, who is not None and who not in active) for key, who in held.items()}
    run = lambda: {tuple(r[:2]): tuple(r[2:]) for r in upkeep.forget_inactive_customers(spark, sf001, date(2024, 7, 1), str(tmp_path)).collect()}
    assert run() == want and {erased for _, erased in want.values()} == {True, False}

    stored = KeyedTable(spark, f"{tmp_path}/indexes", index_jobs.DOCUMENT_LAYOUT).read().collect()
    for r in stored:
        key = f"index/{r['_index']}", r["_id"]
        assert json.loads(r["_source"]) == (docs[key] | {"customerId": None} if want[key][1] else docs[key])
    for r in KeyedTable(spark, f"{tmp_path}/transactions", targets.TRANSACTIONS_TABLE).read().collect():
        assert r.asDict() == table[r["transaction_id"]].asDict() | {"customer_id": want["table", r["transaction_id"]][0]}
    assert run() == {key: (who, False) for key, (who, _) in want.items()}


def test_customer_member_is_found_by_name_only(spark):
    # Made-up documents with the member's name inside other values.
    rows = [
        {"productName": 'a,"customerId":"x"', "customerId": 'c"\\,}', "productBrand": '"customerId"'},
        {"customerId": 17, "productName": "customerId"},
        {"productName": "none"},
    ]
    df = spark.createDataFrame([(json.dumps(r),) for r in rows], "source string").select(documents.customer_of("source"), documents.without_customer("source"))
    got = df.collect()
    assert [r[0] for r in got] == ['c"\\,}', "17", None]
    assert [json.loads(r[1]) for r in got] == [r | {"customerId": None} if "customerId" in r else r for r in rows]


def test_unusual_payments_are_alike_for_every_split(spark, sf001, records, monkeypatch):
    seen, history, want = set(), defaultdict(list), {}
    for r in records:
        if r["transactionId"] in seen:
            continue
        seen.add(r["transactionId"])
        if r["totalAmount"] <= 0 or r["customerId"] is None:
            continue
        paid = history[r["customerId"], r["currency"]]
        if len(paid) >= 5 and r["totalAmount"] > 3.000001 * (usual := sum(paid) / len(paid)):
            want[r["seq"]] = (r["transactionId"], r["customerId"], r["currency"], time_of(r), r["totalAmount"], len(paid), pytest.approx(usual), pytest.approx(r["totalAmount"] / usual))
        paid.append(r["totalAmount"])
    assert want
    monkeypatch.setattr(alerts, "WHOLE_EVERY", 3)
    for batch_rows in (1_000, 1_000_000):
        run = jobs.StreamRun(spark, sf001, batch_rows=batch_rows)
        found = alerts.stream_unusual_payments(spark, sf001, times=3.000001, run=run).collect()
        assert {r["seq"]: tuple(map(naive, r[1:])) for r in found} == want and len(found) == len(want)


def test_history_goes_on_from_earlier_payments(spark):
    rows = [(1, "a", "EUR", 4.0), (2, "a", None, 1.0), (3, "a", "EUR", 6.0), (4, "b", "EUR", 3.0)]
    new = spark.createDataFrame(rows, "seq long, customer_id string, currency string, total_amount double")
    known = spark.createDataFrame([("a", "EUR", 2, 10), ("a", None, 1, 7), ("c", "EUR", 9, 9)], "customer_id string, currency string, payments long, paid long")
    judged = payments.with_history(new, known.withColumn("paid", F.col("paid").cast("decimal(38,6)")))
    assert {r["seq"]: (r["earlier_payments"], r["earlier_paid"]) for r in judged.collect()} == {1: (2, 10), 2: (1, 7), 3: (3, 14), 4: (0, None)}
    assert {tuple(r) for r in payments.history_after(judged).collect()} == {("a", "EUR", 4, 20), ("a", None, 2, 8), ("b", "EUR", 1, 3)}
