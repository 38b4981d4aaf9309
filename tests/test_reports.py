import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from kassa.plans import decoding, reports
from tests.test_totals import _accepted_python, _utc_date


def test_duplicate_payloads_match_brute_force(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "tx_messages.parquet"), columns=["seq", "value", "kafka_partition"]).to_pylist()
    groups = defaultdict(list)
    for r in rows:
        if r["value"]:
            groups[r["value"]].append(r)
    want = sorted(
        (min(x["seq"] for x in g), max(x["seq"] for x in g), len(g), len({x["kafka_partition"] for x in g}))
        for g in groups.values() if len(g) > 1
    )
    got = sorted(tuple(r) for r in decoding.duplicate_payloads(spark, sf001).collect())
    assert got == want


def test_consumer_lag_uses_latest_commit(spark, sf001):
    msgs = pq.read_table(os.path.join(sf001, "tx_messages.parquet"), columns=["kafka_partition", "kafka_offset"]).to_pylist()
    ends = {}
    for m in msgs:
        ends[m["kafka_partition"]] = max(ends.get(m["kafka_partition"], -1), m["kafka_offset"] + 1)
    commits = pq.read_table(os.path.join(sf001, "consumer_offsets.parquet")).to_pylist()
    latest = {}
    for c in commits:
        k = (c["group_id"], c["kafka_partition"])
        if k not in latest or (c["commit_ts"], c["committed_offset"]) > (latest[k]["commit_ts"], latest[k]["committed_offset"]):
            latest[k] = c
    want = sorted((g, p, ends[p], c["committed_offset"], ends[p] - c["committed_offset"]) for (g, p), c in latest.items() if p in ends)
    assert sorted(tuple(r) for r in reports.consumer_lag(spark, sf001).collect()) == want


def test_sketches_within_bounds(spark, sf001):
    recs = _accepted_python(sf001)
    n = len(recs)
    per_day = defaultdict(set)
    for r in recs:
        if r["customerId"] is not None:
            per_day[_utc_date(r["transactionDate"])].add(r["customerId"])
    for row in reports.approx_distinct_customers_per_day(spark, sf001).collect():
        exact = len(per_day[row["transaction_date"]])
        assert abs(row["est_customers"] - exact) <= 0.05 * exact
    counts = Counter(r["productId"] for r in recs if r["productId"] is not None)
    got = {r["product_id"]: r["est_records"] for r in reports.heavy_hitter_products(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())
    by_cat = defaultdict(list)
    for r in recs:
        by_cat[r["productCategory"]].append(r["totalAmount"])
    for row in reports.approx_amount_quantiles_per_category(spark, sf001).collect():
        values = sorted(by_cat[row["category"]])
        assert row["records"] == len(values)
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_top_products_ranked(spark, sf001):
    rows = reports.top_products_per_category(spark, sf001).collect()
    by_cat = defaultdict(list)
    for r in rows:
        by_cat[r["category"]].append(r)
    for cat_rows in by_cat.values():
        cat_rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in cat_rows] == list(range(1, len(cat_rows) + 1)) and len(cat_rows) <= 10
        keys = [(-r["total_sales"], r["product_id"]) for r in cat_rows]
        assert keys == sorted(keys)


def test_month_over_month_growth(spark, sf001):
    rows = {(r["year"], r["month"], r["category"]): r for r in reports.month_over_month_growth(spark, sf001).collect()}
    for (y, m, c), r in rows.items():
        prev = rows.get((y - 1, 12, c) if m == 1 else (y, m - 1, c))
        assert r["prev_sales"] == (prev["total_sales"] if prev else None)


def test_cumulative_sales_restart_each_month(spark, sf001):
    rows = sorted(reports.cumulative_sales_in_month(spark, sf001).collect())
    run, month = 0.0, None
    for r in rows:
        key = (r["transaction_date"].year, r["transaction_date"].month)
        run = r["day_sales"] if key != month else run + r["day_sales"]
        month = key
        assert abs(r["month_to_date"] - run) < 1e-6


def test_forecast_and_anomalies_cover_their_days(spark, sf001):
    fc = reports.daily_sales_forecast(spark, sf001).collect()
    assert len(fc) == 28 and sorted(r["days_ahead"] for r in fc) == list(range(1, 29))
    an = reports.anomalous_sales_days(spark, sf001)
    with_sales = reports.reconcile_day_totals(spark, sf001).where("computed_total IS NOT NULL").agg({"transaction_date": "min"}).first()[0]
    dates = sorted(r["transaction_date"] for r in an.collect())
    assert dates[0] == with_sales and len(set(dates)) == len(dates) == (dates[-1] - dates[0]).days + 1


def _daily(spark, totals):
    from datetime import date, timedelta

    rows = [(date(2024, 1, 1) + timedelta(days=i), float(v)) for i, v in enumerate(totals) if v]
    return spark.createDataFrame(rows, "transaction_date date, total_sales double")


def test_a_day_without_sales_is_flagged(spark):
    from kassa.operators.forecast import anomalous_sales_days

    days = anomalous_sales_days(_daily(spark, [100, 104, 98, 101] * 7 + [0, 100])).collect()
    assert len(days) == 30
    assert [r["transaction_date"].isoformat() for r in days if r["is_anomaly"]] == ["2024-01-29"]


def test_short_flat_series_has_a_flat_forecast(spark):
    from kassa.operators.forecast import daily_sales_forecast

    forecast = daily_sales_forecast(_daily(spark, [103] * 14)).collect()
    assert len(forecast) == 28 and all(abs(r["forecast_sales"] - 103) < 1e-6 for r in forecast)
