import math
import os

import duckdb
import pytest

from kassa.operators.decoding import DUPLICATE_PAYLOADS_SQL
from kassa.operators.latest import COMPACT_TRANSACTIONS_TABLE_SQL
from kassa.operators.offsets import CONSUMER_LAG_SQL
from kassa.plans import decoding, reports

CASES = [
    ("compact_transactions_table", reports.compact_transactions_table, COMPACT_TRANSACTIONS_TABLE_SQL),
    ("consumer_lag", reports.consumer_lag, CONSUMER_LAG_SQL),
    ("duplicate_payloads", decoding.duplicate_payloads, DUPLICATE_PAYLOADS_SQL),
]


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["tx_messages", "tx_store", "consumer_offsets"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return con.execute(sql).fetchall()


def _key(v):
    if hasattr(v, "timestamp"):
        return round(v.timestamp() * 1000)
    return v


def _norm(rows):
    return sorted((tuple(_key(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = _norm(tuple(r) for r in job(spark, data_dir).collect())
    want = _norm(_duck(data_dir, sql))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert (a == b) or (isinstance(a, float) and math.isclose(a, b)), (name, g, w)
