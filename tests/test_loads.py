from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kassa.plans import archive, loads, targets
from kassa.schemas import DAY_TOTALS_TABLE, MONTH_TOTALS_TABLE, TRANSACTIONS_TABLE
from kassa.sinks.keyed_table import KeyedTable
from kassa.sources.tables import MESSAGE_COLUMNS, read_messages
from tests import brute_force
from tests.test_streaming import _printed


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_yearly_loads_keep_a_journal_and_end_like_one_load(spark, sf0001, tmp_path, tmp_path_factory):
    journal = loads.scheduled_loads(spark, sf0001, folder=str(tmp_path))
    code = "from kassa.plans import loads; loads.scheduled_loads(spark, sys.argv[2])"
    by_driver, printed = _printed(code, str(tmp_path_factory.mktemp("console")), sf0001)
    found = {r["run_start"].year: r for r in journal.collect()}

    messages = pq.read_table(f"{sf0001}/tx_messages.parquet", columns=["broker_ts"])["broker_ts"].to_pylist()
    of_year, accepted = Counter(ts.year for ts in messages), defaultdict(list)
    for r in brute_force.accepted_records(sf0001):
        accepted[r["broker_ts"].year].append(r)
    held = set(pq.read_table(f"{sf0001}/tx_store.parquet")["transaction_id"].to_pylist())
    assert sorted(found) == sorted(of_year) and len(of_year) > 1
    so_far = []
    for year in sorted(of_year):
        ids = {r["transactionId"] for r in accepted[year]}
        so_far += [r["totalAmount"] for r in accepted[year]]
        want = (of_year[year], len(accepted[year]), of_year[year] - len(accepted[year]), len(ids - held), len(ids & held), len(held | ids))
        assert tuple(found[year][1:7]) == want
        assert found[year]["sales_to_date"] == brute_force.exact_sum(so_far)
        held |= ids
    assert len(printed) == len(so_far) and by_driver == []

    tables = {
        TRANSACTIONS_TABLE: targets.upsert_transactions,
        DAY_TOTALS_TABLE: targets.upsert_sales_per_day,
        MONTH_TOTALS_TABLE: targets.upsert_sales_per_month,
    }
    stored = lambda layout: _rows(KeyedTable(spark, f"{tmp_path}/{layout.name}", layout).read())
    for layout, job in tables.items():
        assert stored(layout) == _rows(job(spark, sf0001)), layout.name
    assert KeyedTable(spark, f"{tmp_path}/quarantine", loads.QUARANTINE).read().count() == len(messages) - len(so_far)

    # A repeated run changes nothing, also one that died before its journal entry was finished.
    before = _rows(journal), stored(TRANSACTIONS_TABLE), stored(MONTH_TOTALS_TABLE)
    book = KeyedTable(spark, f"{tmp_path}/journal", loads.JOURNAL)
    finished = F.expr("run_start < '2024-01-01'")
    book.replace(book.rows().withColumns({"finished": finished, "version": finished.cast("long")}))
    again = loads.scheduled_loads(spark, sf0001, folder=str(tmp_path), show=False)
    assert (_rows(again), stored(TRANSACTIONS_TABLE), stored(MONTH_TOTALS_TABLE)) == before


def test_replayed_records_take_their_place_by_seq(spark, sf001, tmp_path):
    got = {r["transaction_id"]: r for r in loads.quarantine_replay(spark, sf001, str(tmp_path)).collect()}
    old = {r["seq"] for r in brute_force.accepted_records(sf001)}
    now = brute_force.accepted_records(sf001, ignore_unknown=True)
    want = {r["transactionId"]: r for r in brute_force.latest_records(now)}
    stored = set(pq.read_table(f"{sf001}/tx_store.parquet")["transaction_id"].to_pylist())
    assert set(got) == set(want) | stored
    assert any(r["seq"] not in old for r in want.values())
    for name, r in got.items():
        record = want.get(name)
        assert r["replayed"] == (record is not None and record["seq"] not in old)
        if record:
            assert (r["total_amount"], r["product_name"], r["currency"]) == (record["totalAmount"], record["productName"], record["currency"])
    left = KeyedTable(spark, f"{tmp_path}/quarantine", loads.QUARANTINE).read()
    messages = pq.read_table(f"{sf001}/tx_messages.parquet", columns=["seq"]).num_rows
    assert left.count() == messages - len(now) and left.where("reject_reason is null").count() == 0
    assert _rows(loads.quarantine_replay(spark, sf001, str(tmp_path))) == sorted(map(repr, got.values()))


def test_archive_holds_every_record_once(spark, sf0001, tmp_path):
    messages = read_messages(spark, sf0001, MESSAGE_COLUMNS)
    half = messages.where("seq % 2 = 0")
    archive.archive_topic(spark, sf0001, str(tmp_path), half)
    manifest = archive.archive_topic(spark, sf0001, str(tmp_path))
    stored = archive.read_archive(spark, str(tmp_path))
    assert _rows(stored.select(*MESSAGE_COLUMNS)) == _rows(messages)
    want = defaultdict(list)
    for r in pq.read_table(f"{sf0001}/tx_messages.parquet").to_pylist():
        want[r["topic"], r["broker_ts"].date(), r["kafka_partition"]].append((r["kafka_offset"], len(r["value"] or b"")))
    want = {(*k, len(v), min(v)[0], max(v)[0], sum(n for _, n in v)) for k, v in want.items()}
    assert {tuple(r) for r in manifest.collect()} == want
    assert {tuple(r) for r in archive.archive_topic(spark, sf0001, str(tmp_path)).collect()} == want


def test_ids_are_counted_without_sending_them_to_the_driver(spark):
    table = spark.createDataFrame([("a",), ("b",), ("c",)], "transaction_id string")
    figures = loads.id_figures(table, spark.createDataFrame([("b",), ("d",), ("b",), ("e",), ("d",)], "transaction_id string"))
    assert [row.asDict() for row in figures.collect()] == [{"inserted": 2, "replaced": 1, "table_rows": 5}]
    assert "Broadcast" not in figures._jdf.queryExecution().executedPlan().toString()
