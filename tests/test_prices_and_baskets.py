"""Reports on customers, products and prices, compared with plain Python."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kassa.operators import baskets
from kassa.plans import reports
from kassa.plans.totals import accepted
from kassa.session import materialize
from kassa.streaming import jobs
from tests import brute_force


@pytest.fixture(scope="module")
def records(sf001):
    return brute_force.accepted_records(sf001)


def time_of(record):
    return datetime(1970, 1, 1) + timedelta(milliseconds=record["transactionDate"])


def test_converted_sales(spark, sf001, records):
    rates = defaultdict(list)
    for r in pq.read_table(f"{sf001}/exchange_rates.parquet").to_pylist():
        if math.isfinite(r["usd_rate"]) and r["usd_rate"] > 0:
            rates[r["currency"]].append((r["rate_date"], r["usd_rate"]))
    want = defaultdict(lambda: [0.0, 0, 0])
    for r in records:
        at, code = time_of(r), (r["currency"] or "").upper()
        known = [rate for rate in rates[code] if rate[0] <= at.date()]
        rate = 1.0 if code == "USD" else max(known)[1] if known else None
        month = want[at.year, at.month]
        month[0] += r["totalAmount"] * (rate or 0)
        month[1 if rate else 2] += 1
    got = {tuple(r[:2]): tuple(r[2:]) for r in reports.sales_per_currency_converted(spark, sf001).collect()}
    assert set(got) == set(want) and any(m[2] for m in want.values())
    for month, (total, *counts) in want.items():
        assert got[month][0] == pytest.approx(total, abs=1e-3) and list(got[month][1:]) == counts


def test_price_history(spark, sf001, records):
    sold = defaultdict(list)
    for r in brute_force.latest_records(records):
        if r["productId"] is not None and r["productPrice"] != 0:
            sold[r["productId"], r["currency"]].append(r)
    want = []
    for key, rows in sold.items():
        rows.sort(key=lambda r: (r["transactionDate"], r["seq"]))
        runs = [list(run) for _, run in groupby(rows, lambda r: r["productPrice"])]
        starts = [time_of(run[0]) for run in runs] + [None]
        for n, run in enumerate(runs):
            units, total = sum(r["productQuantity"] for r in run), brute_force.exact_sum(r["totalAmount"] for r in run)
            want.append((*key, n + 1, run[0]["productPrice"], starts[n], starts[n + 1], len(run), units, total))
    utc = lambda x: x.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(x, datetime) else x
    assert Counter(tuple(map(utc, r)) for r in reports.product_price_history(spark, sf001).collect()) == Counter(want)


def products_by_customer(records):
    bought = defaultdict(set)
    for r in brute_force.latest_records(records):
        if r["productQuantity"] > 0 and r["customerId"] is not None and r["productId"] is not None:
            bought[r["customerId"]].add(r["productId"])
    return bought


def test_also_bought_with_customers_split_over_blocks(spark, sf001, records):
    bought = products_by_customer(records)
    shared = Counter(pair for products in bought.values() for pair in combinations(sorted(products), 2))
    both = {**shared, **{(b, a): n for (a, b), n in shared.items()}}
    found = baskets.shared_customers(materialize(baskets.purchases(accepted(spark, sf001))), block_products=3)
    assert {tuple(r[:2]): r[2] for r in found.collect()} == both
    customers, others, want = Counter(p for products in bought.values() for p in products), defaultdict(list), set()
    for (a, b), n in both.items():
        others[a].append((-n, b))
    for a, ranked in others.items():
        want |= {(a, i, b, -n, customers[a], -n / customers[a]) for i, (n, b) in enumerate(sorted(ranked)[:10], 1)}
    assert {tuple(r) for r in reports.customers_also_bought(spark, sf001).collect()} == want


def test_retention(spark, sf001, records):
    months = defaultdict(set)
    for r in records:
        if r["customerId"] is not None:
            months[r["customerId"]].add(12 * time_of(r).year + time_of(r).month - 1)
    sizes, active = Counter(min(m) for m in months.values()), Counter((min(m), x - min(m)) for m in months.values() for x in m)
    want = {(c, since, sizes[c], n, n / sizes[c]) for (c, since), n in active.items()}
    rows = reports.customer_retention(spark, sf001).collect()
    assert {(12 * r[0].year + r[0].month - 1, *r[1:]) for r in rows} == want and {r[0].day for r in rows} == {1}


def test_recommendations_find_held_out_purchases_better_than_popularity(spark):
    # Made-up customers who mostly buy within their own group of products.
    rows = [(f"c{c}", f"p{c % 5}-{(c * 7 + k * k) % 12}") for c in range(400) for k in range(7)]
    rows += [(f"c{c}", f"top{c % 3}") for c in range(400)]
    bought = spark.createDataFrame(sorted(set(rows)), "customer_id string, product_id string")
    held_out = bought.where((F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(5)) == 0) & ~F.col("product_id").startswith("top"))
    known = materialize(bought.join(held_out, ["customer_id", "product_id"], "left_anti"))
    found = baskets.recommend_products(known, most=8)
    assert found.join(known, ["customer_id", "product_id"]).count() == 0
    assert found.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 8
    popular = known.groupBy("product_id").count().orderBy(F.desc("count")).limit(8)
    hits, by_popularity = found.join(held_out, ["customer_id", "product_id"]).count(), held_out.join(popular, "product_id").count()
    assert hits > 0.8 * held_out.count() > 2 * by_popularity


def test_candidates_are_added_up_where_the_purchases_are(spark):
    # Made-up purchases. Customer a has all that b has, and c's product has no neighbours.
    bought = materialize(spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "z"), ("b", "x"), ("c", "w")], "customer_id string, product_id string"))
    found = baskets.recommend_products(bought)
    # x has 2 customers of 3, and 1 of them bought y; the rest of x's say goes to the popularity of y. The same holds for z.
    score = pytest.approx(1 / 102 + 100 / 102 * (1 / 3), abs=1e-9)
    assert sorted(map(tuple, found.collect())) == [("b", 1, "y", score), ("b", 2, "z", score)]
    above = found._jdf.queryExecution().executedPlan().toString().split("Generate inline")[0]
    assert "Exchange hashpartitioning(customer_id" not in above


def test_repeats_are_dropped_alike_for_every_split(spark, sf0001):
    rows = pq.read_table(f"{sf0001}/tx_messages.parquet").to_pylist()
    last, want = {}, defaultdict(lambda: [0, 0, []])
    for m in sorted(rows, key=lambda m: (m["broker_ts"], m["seq"])):
        record = brute_force.decode(m["value"])
        if record:
            month = want[time_of(record).year, time_of(record).month]
            repeat = m["value"] in last and m["broker_ts"] - last[m["value"]] <= timedelta(days=2)
            month[repeat] += 1
            month[2] += [] if repeat else [record["totalAmount"]]
        last[m["value"]] = m["broker_ts"]
    want = sorted((*month, kept, dropped, brute_force.exact_sum(amounts)) for month, (kept, dropped, amounts) in want.items())
    assert any(r[3] for r in want)
    for batch_rows in (100, 1_000_000):
        run = jobs.StreamRun(spark, sf0001, batch_rows=batch_rows, order=("broker_ts", "seq"))
        assert sorted(map(tuple, jobs.stream_duplicate_filter(spark, sf0001, timedelta(days=2), run).collect())) == want
