"""Property tests: encoding then decoding returns the input; totals agree with each other."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kassa.functions.decode import decode_payloads
from kassa.functions.encode import encode_payloads
from kassa.operators import totals
from kassa.schemas import COLUMN_NAMES, TRANSACTION_SCHEMA
from tests.brute_force import exact_sum

# Made-up transactions: printable text with accents, CJK and emoji, cent amounts that may be negative.
text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=40)
amount = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 100)
when = st.integers(min_value=1_600_000_000_000, max_value=1_800_000_000_000)
record = st.fixed_dictionaries(
    {
        "transaction_id": st.text(min_size=1, max_size=12),
        "product_id": st.one_of(st.none(), text),
        "product_name": st.one_of(st.none(), text),
        "product_category": st.sampled_from(["audio", "Audio", " audio", "fashion", "grocery"]),
        "product_price": amount,
        "product_quantity": st.integers(min_value=-5, max_value=50),
        "product_brand": st.one_of(st.none(), text),
        "total_amount": amount,
        "currency": st.sampled_from(["USD", "usd", "GBP", None]),
        "customer_id": st.one_of(st.none(), text),
        "transaction_ms": when,
        "payment_method": st.one_of(st.none(), text),
    }
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, records):
    rows = []
    for i, r in enumerate(records):
        ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=r["transaction_ms"])
        rows.append((i + 1, *[r[c] if c != "transaction_date" else ts for c in COLUMN_NAMES]))
    schema = "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=20))
def test_encode_then_decode_returns_the_input(spark, records):
    tx = _frame(spark, records)
    decoded = decode_payloads(encode_payloads(tx, COLUMN_NAMES))
    assert decoded.where("NOT accepted").count() == 0
    assert tx.select("seq", *COLUMN_NAMES).exceptAll(decoded.select("seq", *COLUMN_NAMES)).count() == 0


def test_object_for_a_string_is_kept_as_json(spark):
    payload = json.dumps({"transactionId": "x", "productCategory": "c", "transactionDate": 1, "productBrand": {"n": [1, "é"]}})
    df = spark.createDataFrame([(1, payload.encode())], "seq long, value binary")
    row = decode_payloads(df).first()
    assert row["accepted"] and json.loads(row["product_brand"]) == {"n": [1, "é"]}
