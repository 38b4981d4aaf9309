import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kassa.plans import targets
from kassa.plans import totals as batch
from kassa.streaming import jobs


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_month_totals_equal_batch_upsert(spark, sf0001):
    assert _sorted(jobs.stream_month_totals(spark, sf0001)) == _sorted(targets.upsert_sales_per_month(spark, sf0001))


def test_stream_category_and_day_totals_equal_batch(spark, sf0001):
    assert _sorted(jobs.stream_category_totals(spark, sf0001)) == _sorted(targets.upsert_sales_per_category(spark, sf0001))
    assert _sorted(jobs.stream_day_totals_as_coded(spark, sf0001)) == _sorted(targets.upsert_sales_per_day_as_coded(spark, sf0001))


def test_restart_and_redelivery_stay_exact(spark, sf0001):
    want = _sorted(targets.upsert_sales_per_month(spark, sf0001))
    assert _sorted(jobs.restart_from_checkpoint(spark, sf0001)) == want
    assert _sorted(jobs.stream_exactly_once_totals(spark, sf0001)) == want


def test_stream_running_totals_equal_batch(spark, sf0001):
    assert _sorted(jobs.stream_running_totals(spark, sf0001)) == _sorted(batch.running_sales_by_category(spark, sf0001))


def test_load_transactions_equals_batch_upsert(spark, sf0001):
    assert _sorted(jobs.load_transactions(spark, sf0001)) == _sorted(targets.upsert_transactions(spark, sf0001))


def test_late_data_totals_match_month_totals(spark, sf0001):
    late = {(r["year"], r["month"]): r for r in jobs.stream_late_data(spark, sf0001).collect()}
    months = {(r["year"], r["month"]): r["total_sales"] for r in batch.sales_per_month(spark, sf0001).collect()}
    assert {k: v["total_sales"] for k, v in late.items()} == months
    assert sum(v["late_records"] for v in late.values()) > 0


def test_late_records_match_brute_force(spark, sf0001):
    from tests.test_totals import _accepted_python

    records = sorted(_accepted_python(sf0001), key=lambda r: r["seq"])
    seen = None
    late = {}
    for r in records:
        ms = r["transactionDate"]
        key = _month(ms)
        if seen is not None and ms < seen - 86_400_000:
            late[key] = late.get(key, 0) + 1
        seen = ms if seen is None else max(seen, ms)
    got = {(r["year"], r["month"]): r["late_records"] for r in jobs.stream_late_data(spark, sf0001).collect()}
    assert {k: v for k, v in got.items() if v} == late


def _month(ms):
    import datetime as dt

    d = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return d.year, d.month


def test_replaying_again_into_the_same_tables_changes_nothing(spark, sf0001, tmp_path):
    want = _sorted(targets.upsert_sales_per_month(spark, sf0001))
    for _ in range(2):
        assert _sorted(jobs.replay_from_earliest(spark, sf0001, str(tmp_path))) == want


def _split(spark, data_dir, batch_rows):
    return jobs.StreamRun(spark, data_dir, batch_rows=batch_rows)


def test_results_do_not_depend_on_the_micro_batch_split(spark, sf0001):
    months = _sorted(targets.upsert_sales_per_month(spark, sf0001))
    assert _sorted(jobs.stream_month_totals(spark, sf0001, run=_split(spark, sf0001, 200))) == months
    running = _sorted(batch.running_sales_by_category(spark, sf0001))
    assert _sorted(jobs.stream_running_totals(spark, sf0001, run=_split(spark, sf0001, 150))) == running
    late = _sorted(jobs.stream_late_data(spark, sf0001))
    assert _sorted(jobs.stream_late_data(spark, sf0001, run=_split(spark, sf0001, 150))) == late
    exact = jobs.stream_exactly_once_totals(spark, sf0001, fail_after_batch=1, run=_split(spark, sf0001, 200))
    assert _sorted(exact) == months


def test_replay_log_keeps_order_and_grows_by_files(spark, sf0001, tmp_path):
    from kassa.sources.streams import write_replay_log
    from kassa.sources.tables import read_messages

    messages = read_messages(spark, sf0001)
    write_replay_log(messages, str(tmp_path / "log"), batch_rows=100)
    files = sorted((tmp_path / "log").glob("part-*"), key=lambda f: f.stat().st_mtime_ns)
    assert len(files) >= messages.count() // 200
    ranges = [pq.read_table(f, columns=["seq"])["seq"].to_pylist() for f in files]
    assert all(max(a) < min(b) for a, b in zip(ranges, ranges[1:]))


def test_a_large_micro_batch_is_read_by_several_tasks(spark, tmp_path):
    from kassa.schemas import RAW_MESSAGE_SCHEMA
    from kassa.sources.streams import replay_stream, write_replay_log

    columns = [f"CAST({'id' if f.name == 'seq' else 'null'} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_MESSAGE_SCHEMA]
    write_replay_log(spark.range(200_000).selectExpr(*columns), str(tmp_path / "log"), batch_rows=100_000)
    batches = []

    def sink(batch, batch_id):
        batches.append((batch.selectExpr("input_file_name()").distinct().count(), batch.count(), batch.agg({"seq": "max"}).first()[0]))

    jobs.run_until_caught_up(replay_stream(spark, str(tmp_path / "log"), 100_000).writeStream.foreachBatch(sink), str(tmp_path / "check"))
    assert len(batches) == 2 and sum(rows for _, rows, _ in batches) == 200_000
    assert all(files > 1 for files, _, _ in batches) and batches[0][2] < batches[1][2]


def test_every_core_reads_an_equal_share_of_a_large_micro_batch(spark, tmp_path):
    from kassa.schemas import RAW_MESSAGE_SCHEMA
    from kassa.sources.streams import FILE_ROWS, replay_stream, write_replay_log

    cores = spark.sparkContext.defaultParallelism
    rows = FILE_ROWS * (cores + 1)
    columns = [f"CAST({'id' if f.name == 'seq' else 'null'} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_MESSAGE_SCHEMA]
    write_replay_log(spark.range(rows).selectExpr(*columns), str(tmp_path / "log"), rows)
    tasks = []

    def sink(batch, batch_id):
        tasks.append([r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect()])

    jobs.run_until_caught_up(replay_stream(spark, str(tmp_path / "log"), rows).writeStream.foreachBatch(sink), str(tmp_path / "check"))
    assert len(tasks) == 1 and sum(tasks[0]) == rows
    assert len(tasks[0]) == cores and max(tasks[0]) < 1.5 * rows / cores


def test_jobs_go_on_with_a_given_stream_where_they_stopped(spark, sf0001, tmp_path):
    from kassa.schemas import RAW_MESSAGE_SCHEMA
    from kassa.sources.tables import MESSAGE_COLUMNS, read_messages

    messages = read_messages(spark, sf0001, MESSAGE_COLUMNS)
    middle = messages.selectExpr("percentile_approx(seq, 0.5)").first()[0]
    topic, folder = str(tmp_path / "topic"), str(tmp_path / "tables")
    for half in (messages.where(messages.seq <= middle), messages.where(messages.seq > middle)):
        half.coalesce(1).write.mode("append").parquet(topic)
        source = spark.readStream.schema(RAW_MESSAGE_SCHEMA).parquet(topic)
        given = jobs.StreamRun(spark, sf0001, source=source, folder=folder)
        loaded = jobs.load_transactions(spark, sf0001, run=given)
        running = jobs.stream_running_totals(spark, sf0001, run=given)
        months = jobs.stream_month_totals(spark, sf0001, run=given)
    assert _sorted_rows(loaded) == _sorted_rows(targets.upsert_transactions(spark, sf0001))
    assert _sorted(running) == _sorted(batch.running_sales_by_category(spark, sf0001))
    assert _sorted(months) == _sorted(targets.upsert_sales_per_month(spark, sf0001))


def test_fanout_fills_every_target(spark, sf0001):
    counts = {r["target"]: r["rows"] for r in jobs.sales_fanout(spark, sf0001).collect()}
    assert counts["transactions"] == targets.upsert_transactions(spark, sf0001).count()
    assert counts["sales_per_month"] == targets.upsert_sales_per_month(spark, sf0001).count()
    assert counts["sales_per_day"] == targets.upsert_sales_per_day(spark, sf0001).count()
    assert counts["sales_per_category"] == targets.upsert_sales_per_category(spark, sf0001).count()
    assert counts["quarantine"] > 0 and counts["index"] > 0


def test_fanout_keeps_the_latest_version_of_every_id(spark, sf0001, tmp_path):
    from kassa.plans.documents import document_store, index_transactions

    run = jobs.StreamRun(spark, sf0001, batch_rows=300, folder=str(tmp_path))
    jobs.sales_fanout(spark, sf0001, show=False, run=run)
    assert _sorted_rows(targets.scan_table(spark, str(tmp_path), "transactions")) == _sorted_rows(targets.upsert_transactions(spark, sf0001))
    assert _sorted_rows(document_store(spark, f"{tmp_path}/index").read()) == _sorted_rows(index_transactions(spark, sf0001))


def test_resume_reads_only_from_committed_offsets(spark, sf0001):
    from kassa.operators.latest import compact_transactions_table
    from kassa.sources.tables import read_table

    got = {r["transaction_id"]: r for r in jobs.resume_after_stop(spark, sf0001).collect()}
    stored = {r["transaction_id"] for r in compact_transactions_table(read_table(spark, sf0001, "tx_store")).collect()}
    commits = pq.read_table(f"{sf0001}/consumer_offsets.parquet").to_pylist()
    start = {}
    for c in commits:
        if c["group_id"] != "sales-loader":
            continue
        k = c["kafka_partition"]
        if k not in start or (c["commit_ts"], c["committed_offset"]) > start[k][0]:
            start[k] = ((c["commit_ts"], c["committed_offset"]), c["committed_offset"])
    msgs = pq.read_table(f"{sf0001}/tx_messages.parquet").to_pylist()
    from tests import brute_force

    resumed_ids = set()
    for m in msgs:
        if m["kafka_offset"] >= start.get(m["kafka_partition"], (None, 0))[1]:
            d = brute_force.decode(m["value"])
            if d is not None:
                resumed_ids.add(d["transactionId"])
    assert set(got) == stored | resumed_ids


def test_second_resume_loads_nothing_and_keeps_the_table(spark, sf0001, tmp_path, monkeypatch):
    loaded = []
    write_log = jobs.StreamRun.write_log

    def counted(self, messages=None, *args, **kwargs):
        loaded.append(messages.count())
        write_log(self, messages, *args, **kwargs)

    monkeypatch.setattr(jobs.StreamRun, "write_log", counted)
    first = _sorted_rows(jobs.resume_after_stop(spark, sf0001, folder=str(tmp_path)))
    assert _sorted_rows(jobs.resume_after_stop(spark, sf0001, folder=str(tmp_path))) == first
    assert loaded[0] > 0 and loaded[1] == 0


def test_resume_pushes_the_start_offsets_into_the_scan(spark, sf0001):
    from kassa.operators.offsets import resumed_messages
    from kassa.sources.tables import read_messages, read_table

    resumed = resumed_messages(read_messages(spark, sf0001), read_table(spark, sf0001, "consumer_offsets"), "sales-loader")
    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, "100000")  # plans print long filters in full
    try:
        plan = resumed._jdf.queryExecution().toString()
    finally:
        spark.conf.set(length, before)
    pushed = plan.split("PushedFilters: ")[-1].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(kafka_offset" in pushed


def test_resume_starts_uncommitted_and_unknown_partitions_at_zero(spark):
    from kassa.operators.offsets import resumed_messages

    messages = spark.createDataFrame(
        [(0, 4), (0, 5), (1, 0), (None, 0), (2, None)], "kafka_partition int, kafka_offset long"
    )
    offsets = spark.sql("SELECT 'g' AS group_id, 0 AS kafka_partition, 5L AS committed_offset, now() AS commit_ts")
    for group, want in [("g", {(0, 5), (1, 0), (None, 0)}), ("other", {(0, 4), (0, 5), (1, 0), (None, 0)})]:
        assert {tuple(r) for r in resumed_messages(messages, offsets, group).collect()} == want


CONSOLE_SESSION = """
import sys
from pyspark.sql import SparkSession
from kassa.sinks.console import print_in_full
from kassa.streaming import jobs
conf = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": sys.argv[1]}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
"""


def _printed(code, *args):
    """What a session of its own prints: the records on the driver's output, and those on the console of its tasks."""
    command, root = [sys.executable, "-c", CONSOLE_SESSION + code, *args], Path(__file__).parents[1]
    run = subprocess.run(command, cwd=root, capture_output=True, check=True, encoding="utf-8")
    return [[json.loads(x) for x in out.splitlines() if x.startswith("{")] for out in (run.stdout, run.stderr)]


def test_tasks_print_their_own_records_in_full(tmp_path):
    code = "print_in_full(spark.range(5000).selectExpr('id AS seq', 'repeat(char(65), 300) AS name', 'CAST(null AS int) AS n'), 'b')"
    by_driver, by_tasks = _printed(code, str(tmp_path))
    assert by_driver == []
    assert sorted(by_tasks, key=lambda r: r["seq"]) == [{"seq": i, "name": "A" * 300, "n": None} for i in range(5000)]


def test_fanout_prints_every_accepted_record_once(spark, sf0001, tmp_path):
    from kassa.plans.totals import accepted

    by_driver, by_tasks = _printed("jobs.sales_fanout(spark, sys.argv[2])", str(tmp_path), sf0001)
    assert by_driver == []
    assert sorted(r["seq"] for r in by_tasks) == sorted(r["seq"] for r in accepted(spark, sf0001).select("seq").collect())


def _sorted_rows(df):
    return sorted(map(repr, df.collect()))
