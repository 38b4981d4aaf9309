from pyspark.sql import functions as F

from kassa.plans import targets
from kassa.operators import totals
from kassa.plans.totals import accepted
from kassa.schemas import MONTH_TOTALS_TABLE, TARGET_TABLES, TRANSACTIONS_TABLE
from kassa.session import new_run_dir
from kassa.sinks.keyed_table import KeyedTable


def test_upsert_replaces_and_keeps(spark, sf001):
    stored = {(r["year"], r["month"]): r["total_sales"] for r in spark.read.parquet(f"{sf001}/stored_month_totals.parquet").collect()}
    new = {(r["year"], r["month"]): r["total_sales"] for r in totals.sales_per_month(accepted(spark, sf001)).collect()}
    got = {(r["year"], r["month"]): r["total_sales"] for r in targets.upsert_sales_per_month(spark, sf001).collect()}
    assert got == {**stored, **new}


MONTH_ROWS = "year int, month int, total_sales double, version long, records long"


def month_table(spark, name, *initial):
    table = KeyedTable(spark, new_run_dir(spark, name), MONTH_TOTALS_TABLE)
    table.create_if_absent(spark.createDataFrame(initial, "year int, month int, total_sales double"))
    return table


def test_the_row_with_the_latest_record_counts_whenever_it_was_written(spark):
    table = month_table(spark, "versions", (2023, 12, 1.0), (2024, 1, 1.0))
    newer, older = (2024, 1, 30.0, 9, 3), (2024, 1, 20.0, 5, 2)
    for rows in ([newer], [older], [newer], [(2024, 2, 7.0, 9, 1), (2024, 2, 8.0, 9, 2)]):
        table.add(spark.createDataFrame(rows, MONTH_ROWS))
    want = [(2023, 12, 1.0), (2024, 1, 30.0), (2024, 2, 8.0)]
    assert sorted(map(tuple, table.read().collect())) == want
    assert sorted(map(tuple, table.merge().collect())) == want
    # Also when the newer row is already part of the stored table.
    table.merge(spark.createDataFrame([older], MONTH_ROWS))
    again = KeyedTable(spark, table.path, MONTH_TOTALS_TABLE)
    assert again.create_if_absent() is False
    assert sorted(map(tuple, again.read().collect())) == want


def test_an_unfinished_snapshot_is_passed_over(spark):
    table = month_table(spark, "half", (2024, 1, 5.0))
    jvm = spark.sparkContext._jvm
    left = jvm.org.apache.hadoop.fs.Path(f"{table.path}/snapshot=1/_temporary/0")
    left.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(left)
    reopened = KeyedTable(spark, table.path, MONTH_TOTALS_TABLE)
    assert reopened.read().count() == 1
    assert reopened.merge(spark.createDataFrame([(2024, 2, 7.0, 9, 1)], MONTH_ROWS)).count() == 2
    assert KeyedTable(spark, table.path, MONTH_TOTALS_TABLE).folder == reopened.folder != f"{table.path}/snapshot=1"


def test_ensure_tables_layout_and_rerun(spark, sf001):
    root = new_run_dir(spark, "ensure")
    first = sorted(targets.ensure_tables(spark, sf001, root).collect())
    second = sorted(targets.ensure_tables(spark, sf001, root).collect())
    assert first == second
    assert len(first) == sum(len(t.columns) for t in TARGET_TABLES)
    keyed = {(r["table_name"], r["column_name"]) for r in first if r["in_key"]}
    assert ("transactions", "transaction_id") in keyed and ("sales_per_month", "year") in keyed


def test_upsert_transactions_overlays_store(spark, sf001):
    got = targets.upsert_transactions(spark, sf001)
    assert got.count() == got.select("transaction_id").distinct().count()
    latest = accepted(spark, sf001).select("transaction_id").distinct()
    assert latest.join(got, "transaction_id", "left_anti").count() == 0
    assert got.where(F.col("transaction_id").isNull()).count() == 0


def test_scan_table_reads_each_target(spark, sf001):
    root = new_run_dir(spark, "scan")
    targets.ensure_tables(spark, sf001, root)
    stored = spark.read.parquet(f"{sf001}/stored_month_totals.parquet").dropDuplicates()
    assert targets.scan_table(spark, root, "sales_per_month").count() == stored.count()
    assert targets.scan_table(spark, root, "transactions").count() == spark.read.parquet(
        f"{sf001}/tx_store.parquet").select("transaction_id").distinct().count()


def test_runs_on_one_path_leave_plain_parquet_with_one_row_per_key(spark, sf0001):
    path = new_run_dir(spark, "kept")
    for job, layout in ((targets.upsert_sales_per_month, MONTH_TOTALS_TABLE), (targets.upsert_transactions, TRANSACTIONS_TABLE)):
        once = sorted(map(repr, job(spark, sf0001, f"{path}/{layout.name}").collect()))
        assert sorted(map(repr, job(spark, sf0001, f"{path}/{layout.name}").collect())) == once
        stored = spark.read.parquet(KeyedTable(spark, f"{path}/{layout.name}", layout).folder)
        assert sorted(map(repr, stored.select(*layout.columns).collect())) == once
        assert stored.select(*layout.key).distinct().count() == len(once)
