"""Breakdown reports against plain-Python versions over the same decoded records."""

from collections import defaultdict

import pytest

from kassa.plans import reports
from kassa.plans import totals as jobs
from tests import brute_force
from tests.test_totals import _accepted_python, _utc_date


@pytest.fixture(scope="module")
def recs(sf001):
    return sorted(_accepted_python(sf001), key=lambda r: r["seq"])


def _ym(ms):
    d = _utc_date(ms)
    return d.year, d.month


def test_last_instant_per_day(spark, sf001, recs):
    instants = defaultdict(lambda: [[], 0])
    for r in recs:
        inst = instants[r["transactionDate"]]
        inst[0].append(r["totalAmount"])
        inst[1] = max(inst[1], r["seq"])
    best = {}
    for ms, (amounts, last) in instants.items():
        day = _utc_date(ms)
        if day not in best or last > best[day][0]:
            best[day] = (last, brute_force.exact_sum(amounts))
    got = {r["transaction_date"]: r["total_sales"] for r in jobs.sales_per_day_last_instant(spark, sf001).collect()}
    assert got == {d: v for d, (_, v) in best.items()}


def test_currency_month_and_brand_breakdowns(spark, sf001, recs):
    cur = defaultdict(list)
    brand = defaultdict(lambda: [0, []])
    for r in recs:
        cur[(*_ym(r["transactionDate"]), r["currency"])].append(r["totalAmount"])
        b = brand[(r["productCategory"], r["productBrand"])]
        b[0] += r["productQuantity"]
        b[1].append(r["totalAmount"])
    got = {(r["year"], r["month"], r["currency"]): (r["records"], r["total_sales"]) for r in jobs.sales_per_currency_month(spark, sf001).collect()}
    assert got == {k: (len(v), brute_force.exact_sum(v)) for k, v in cur.items()}
    got = {(r["category"], r["brand"]): (r["units"], r["total_sales"]) for r in jobs.sales_per_brand_category(spark, sf001).collect()}
    assert got == {k: (u, brute_force.exact_sum(v)) for k, (u, v) in brand.items()}


def test_customers_and_products(spark, sf001, recs):
    cust = defaultdict(list)
    prod = {}
    for r in recs:
        cust[r["customerId"]].append(r)
        p = prod.setdefault(r["productId"], {"name": None, "n": 0, "units": 0, "amounts": []})
        p["name"] = r["productName"]
        p["n"] += 1
        p["units"] += r["productQuantity"]
        p["amounts"].append(r["totalAmount"])
    got = {r["customer_id"]: r for r in jobs.sales_per_customer(spark, sf001).collect()}
    assert set(got) == set(cust)
    for k, rs in cust.items():
        g = got[k]
        assert (g["records"], g["distinct_transactions"]) == (len(rs), len({x["transactionId"] for x in rs}))
        assert g["total_sales"] == brute_force.exact_sum([x["totalAmount"] for x in rs])
        assert round(g["first_purchase"].timestamp() * 1000) == min(x["transactionDate"] for x in rs)
    got = {r["product_id"]: r for r in jobs.sales_per_product(spark, sf001).collect()}
    assert {k: (g["product_name"], g["records"], g["units"], g["total_sales"]) for k, g in got.items()} == {
        k: (p["name"], p["n"], p["units"], brute_force.exact_sum(p["amounts"])) for k, p in prod.items()
    }


def test_refunds_dedup_and_activity(spark, sf001, recs):
    ref = defaultdict(lambda: [0, [], []])
    for r in recs:
        x = ref[_ym(r["transactionDate"])]
        if r["productQuantity"] < 0 or r["totalAmount"] < 0:
            x[0] += 1
        (x[1] if r["totalAmount"] < 0 else x[2] if r["totalAmount"] > 0 else []).append(r["totalAmount"])
    got = {(r["year"], r["month"]): (r["refund_records"], r["refund_amount"], r["gross_sales"]) for r in reports.refunds_per_month(spark, sf001).collect()}
    assert got == {k: (n, brute_force.exact_sum(neg), brute_force.exact_sum(pos)) for k, (n, neg, pos) in ref.items()}

    latest = {}
    for r in recs:
        latest[r["transactionId"]] = r
    dedup = defaultdict(list)
    for r in latest.values():
        dedup[_ym(r["transactionDate"])].append(r["totalAmount"])
    got = {(r["year"], r["month"]): (r["transactions"], r["total_sales"]) for r in reports.dedup_sales_per_month(spark, sf001).collect()}
    assert got == {k: (len(v), brute_force.exact_sum(v)) for k, v in dedup.items()}

    first = {}
    active = defaultdict(set)
    for r in recs:
        if r["customerId"] is None:
            continue
        active[_ym(r["transactionDate"])].add(r["customerId"])
        first[r["customerId"]] = min(first.get(r["customerId"], r["transactionDate"]), r["transactionDate"])
    new = defaultdict(int)
    for ms in first.values():
        new[_ym(ms)] += 1
    got = {(r["year"], r["month"]): (r["active_customers"], r["new_customers"]) for r in reports.customer_activity_per_month(spark, sf001).collect()}
    assert got == {k: (len(v), new.get(k, 0)) for k, v in active.items()}


def test_category_share_sums_to_one(spark, sf001):
    sums = defaultdict(float)
    for r in reports.category_share_per_month(spark, sf001).collect():
        if r["share"] is not None:
            sums[(r["year"], r["month"])] += r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())
