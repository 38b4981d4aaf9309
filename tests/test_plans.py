"""Executed plans of the batch jobs: built-in expressions only, no single-partition stages."""

import pytest

from kassa.__main__ import jobs
from kassa.plans import totals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_JOBS = sorted(
    name for name, fn in jobs().items() if fn.__module__.startswith("kassa.plans")
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plan_has_no_python_and_no_single_partition_exchange(spark, sf0001, name):
    df = jobs()[name](spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
    # A single-partition exchange may only gather one partial aggregate row
    # per task (a global total); it must never feed a window or a sort.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and "ReusedExchange" not in line:
            child = next(x for x in lines[i + 1 :] if x.strip(" :+-*").strip())
            assert "HashAggregate" in child and "partial_" in child, (name, line, child)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = totals.sales_per_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "seq" in scan and "value" in scan and "broker_ts" not in scan and "msg_key" not in scan
