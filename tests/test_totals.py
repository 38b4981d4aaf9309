import datetime as dt
import os
from collections import defaultdict
from datetime import timezone

import pytest

from kassa.operators import latest, totals
from kassa.operators.decoding import accepted_transactions
from kassa.plans import totals as jobs
from tests import brute_force
from tests.golden import golden_messages

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    return accepted_transactions(golden_messages(spark))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_golden_sales_per_category(golden):
    assert _rows(totals.sales_per_category(golden), "transaction_date", "category", "total_sales") == [
        (D(2024, 1, 31), "audio", 170.25),
        (D(2024, 1, 31), "fashion", 55.5),
        (D(2024, 2, 1), "grocery", -5.0),
    ]


def test_golden_sales_per_category_daily(golden):
    assert _rows(totals.sales_per_category_daily(golden), "transaction_date", "category", "total_sales") == [
        (D(2023, 12, 31), "fashion", 10.0),
        (D(2024, 1, 31), "audio", 130.25),
        (D(2024, 1, 31), "fashion", 20.5),
        (D(2024, 2, 1), "audio", 40.0),
        (D(2024, 2, 1), "fashion", 25.0),
        (D(2024, 2, 1), "grocery", -5.0),
    ]


def test_golden_sales_per_day_and_last_instant(golden):
    assert _rows(totals.sales_per_day(golden), "transaction_date", "total_sales") == [
        (D(2023, 12, 31), 10.0), (D(2024, 1, 31), 150.75), (D(2024, 2, 1), 60.0)
    ]
    assert _rows(totals.sales_per_day_last_instant(golden), "transaction_date", "total_sales") == [
        (D(2023, 12, 31), 10.0), (D(2024, 1, 31), 50.75), (D(2024, 2, 1), -5.0)
    ]


def test_golden_sales_per_month(golden):
    assert _rows(totals.sales_per_month(golden), "year", "month", "total_sales") == [
        (2023, 12, 10.0), (2024, 1, 150.75), (2024, 2, 60.0)
    ]


def test_golden_latest(golden):
    rows = {r["transaction_id"]: r for r in latest.latest_transactions(golden).collect()}
    assert len(rows) == 6
    assert rows["t2"]["total_amount"] == 25.0 and rows["t2"]["product_brand"] is None
    assert sum(r["total_amount"] for r in rows.values()) == 200.25


def _accepted_python(data_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir, "tx_messages.parquet"), columns=["seq", "value"]).to_pylist()
    out = []
    for r in table:
        d = brute_force.decode(r["value"])
        if d is not None:
            d["seq"] = r["seq"]
            out.append(d)
    return out


def _utc_date(ms):
    return (dt.datetime(1970, 1, 1, tzinfo=timezone.utc) + dt.timedelta(milliseconds=ms)).date()


@pytest.fixture(scope="module")
def python_records(sf001):
    return _accepted_python(sf001)


def test_sales_per_day_matches_brute_force(spark, sf001, python_records):
    want = defaultdict(list)
    for r in python_records:
        want[_utc_date(r["transactionDate"])].append(r["totalAmount"])
    got = {r["transaction_date"]: r["total_sales"] for r in jobs.sales_per_day(spark, sf001).collect()}
    assert got == {k: brute_force.exact_sum(v) for k, v in want.items()}


def test_sales_per_category_matches_brute_force(spark, sf001, python_records):
    want = defaultdict(list)
    first = {}
    for r in sorted(python_records, key=lambda r: r["seq"]):
        want[r["productCategory"]].append(r["totalAmount"])
        first.setdefault(r["productCategory"], _utc_date(r["transactionDate"]))
    got = {r["category"]: (r["transaction_date"], r["total_sales"]) for r in jobs.sales_per_category(spark, sf001).collect()}
    assert got == {k: (first[k], brute_force.exact_sum(v)) for k, v in want.items()}


def test_totals_share_one_grand_total(spark, sf001):
    grand = [
        sum(r["total_sales"] for r in job(spark, sf001).collect())
        for job in (jobs.sales_per_category, jobs.sales_per_category_daily, jobs.sales_per_day, jobs.sales_per_month)
    ]
    assert max(grand) - min(grand) < 1e-6


def test_running_last_row_equals_aggregate(spark, sf001):
    run = jobs.running_sales_by_month(spark, sf001).collect()
    last = {}
    for r in sorted(run, key=lambda r: r["seq"]):
        last[(r["year"], r["month"])] = r["total_sales"]
    agg = {(r["year"], r["month"]): r["total_sales"] for r in jobs.sales_per_month(spark, sf001).collect()}
    assert last == agg


def test_latest_keeps_largest_seq(spark, sf001, python_records):
    want = {}
    for r in sorted(python_records, key=lambda r: r["seq"]):
        want[r["transactionId"]] = r["seq"]
    got = {r["transaction_id"]: r["seq"] for r in jobs.latest_transactions(spark, sf001).collect()}
    assert got == want
