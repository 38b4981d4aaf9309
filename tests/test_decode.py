import os
import pytest

from kassa.functions.decode import decode_payloads
from kassa.plans import decoding
from kassa.schemas import CAMEL_TO_SNAKE, PAYLOAD_NAMES
from tests import brute_force

BASE = (
    '"transactionId":"t1","productId":"p1","productName":"speaker","productCategory":"audio",'
    '"productPrice":50.0,"productQuantity":2,"productBrand":"b1","totalAmount":100.0,"currency":"USD",'
    '"customerId":"c1","paymentMethod":"card"'
)


def _msg(body: str) -> bytes:
    return ("{" + body + "}").encode()


def _decode_values(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value binary")
    return {r["seq"]: r for r in decode_payloads(df).collect()}


def _ms(row):
    ts = row["transaction_date"]
    return None if ts is None else int(round(ts.timestamp() * 1000))


CASES = [
    # (payload, accepted, expected field overrides)
    (_msg(BASE + ',"transactionDate":"2024-01-31T10:00:00.000"'), True, {"transaction_date_ms": 1706695200000}),
    (_msg(BASE + ',"transactionDate":1706745600000'), True, {"transaction_date_ms": 1706745600000}),
    (_msg(BASE + ',"transactionDate":"2024-01-31T23:30:00.000-02:00"'), True, {"transaction_date_ms": 1706751000000}),
    (_msg(BASE + ',"transactionDate":"2024-01-31T12:00:00.500999"'), True, {"transaction_date_ms": 1706702400500}),
    (_msg(BASE + ',"transactionDate":"2023-12-31T23:59:59.999Z"'), True, {"transaction_date_ms": 1704067199999}),
    (_msg(BASE.replace('"productQuantity":2', '"productQuantity":2.9') + ',"transactionDate":1'), True, {"product_quantity": 2}),
    (_msg(BASE.replace('"productQuantity":2', '"productQuantity":-1.7') + ',"transactionDate":1'), True, {"product_quantity": -1}),
    (_msg(BASE.replace('"productPrice":50.0', '"productPrice":"1.5"') + ',"transactionDate":1'), True, {"product_price": 1.5}),
    (_msg(BASE.replace('"productPrice":50.0,', '') + ',"transactionDate":1'), True, {"product_price": 0.0}),
    (_msg(BASE.replace('"productPrice":50.0', '"productPrice":null') + ',"transactionDate":1'), True, {"product_price": 0.0}),
    (_msg(BASE.replace('"productBrand":"b1"', '"productBrand":null') + ',"transactionDate":1'), True, {"product_brand": None}),
    (_msg(BASE.replace('"productBrand":"b1"', '"productBrand":{"name":"x","tier":2}') + ',"transactionDate":1'), True, {"product_brand": '{"name":"x","tier":2}'}),
    (_msg(BASE.replace('"productCategory":"audio"', '"productCategory":" Audio "') + ',"transactionDate":1'), True, {"product_category": " Audio "}),
    (_msg(BASE + ',"transactionDate":1') + b" trailing text", True, {}),
    (_msg(BASE + ',"transactionDate":1') + b' {"transactionDate":"x"}', True, {"transaction_date_ms": 1}),
    (_msg(BASE.replace('"productBrand":"b1"', '"productBrand":{"transactionDate":"x"}') + ',"transactionDate":1'), True, {"transaction_date_ms": 1}),
    (_msg(BASE + ',"transaction\\u0044ate":"1706745600000"'), False, {}),
    (_msg(BASE + ',"transactionDate":"1706745600000"'), False, {}),
    (_msg(BASE.replace('"totalAmount":100.0', '"totalAmount":"12d"') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"totalAmount":100.0', '"totalAmount":"12f"') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"totalAmount":100.0', '"totalAmount":"0x1p3"') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"totalAmount":100.0', '"totalAmount":"abc"') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"totalAmount":100.0', '"totalAmount":"NaN"') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"totalAmount":100.0', '"totalAmount":"Infinity"') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"totalAmount":100.0', '"totalAmount":1e30') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"totalAmount":100.0', '"totalAmount":NaN') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"productQuantity":2', '"productQuantity":3000000000') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"productCategory":"audio"', '"productcategory":"audio"') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"productCategory":"audio",', '') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"transactionId":"t1"', '"transactionId":null') + ',"transactionDate":1'), False, {}),
    (_msg(BASE), False, {}),
    (_msg(BASE + ',"transactionDate":"2024-01-31T10:00Z"'), True, {"transaction_date_ms": 1706695200000}),
    (_msg(BASE + ',"transactionDate":"2024-01-31T10:00+0530"'), True, {"transaction_date_ms": 1706675400000}),
    (_msg(BASE + ',"transactionDate":"2024-01-31T12:00:00.123456789Z"'), True, {"transaction_date_ms": 1706702400123}),
    (_msg(BASE + ',"transactionDate":1706745600000.9'), True, {"transaction_date_ms": 1706745600000}),
    (_msg(BASE + ',"transactionDate":1.7067456E12'), True, {"transaction_date_ms": 1706745600000}),
    (_msg(BASE + ',"transactionDate":true'), False, {}),
    (_msg(BASE + ',"transactionDate":"2024-01-31"'), False, {}),
    (_msg(BASE + ',"transactionDate":"10:00:00"'), False, {}),
    (_msg(BASE + ',"transactionDate":"2024-02-30T10:00:00"'), False, {}),
    (_msg(BASE + ',"transactionDate":"1706745600000"'), False, {}),
    (_msg(BASE.replace('"productName":"speaker"', '"productName":"' + "x" * 256 + '"') + ',"transactionDate":1'), False, {}),
    (_msg(BASE.replace('"productName":"speaker"', '"productName":"' + "é" * 255 + '"') + ',"transactionDate":1'), True, {}),
    (None, False, {}),
    (b"", False, {}),
    (b"null", False, {}),
    (b"[1, 2]", False, {}),
    (b"{'transactionId': 't1'}", False, {}),
    (b'{"transactionId": "t1", "productCat', False, {}),
    (b'{"transactionId": "\xff\xfe"}', False, {}),
]


def test_decoder_cases(spark):
    rows = _decode_values(spark, [c[0] for c in CASES])
    for i, (payload, accepted, expected) in enumerate(CASES):
        row = rows[i]
        assert row["accepted"] is accepted, (payload, row["reject_reason"])
        assert (row["reject_reason"] is None) is accepted
        if not accepted:
            assert all(row[CAMEL_TO_SNAKE[n]] is None for n in PAYLOAD_NAMES)
            continue
        for k, v in expected.items():
            if k == "transaction_date_ms":
                assert _ms(row) == v, payload
            else:
                assert row[k] == v, (payload, k)


def test_decoder_does_not_depend_on_session_zone(spark):
    values = [_msg(BASE + ',"transactionDate":"2024-03-10T02:30:00.000"')]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(0, values[0])], "seq long, value binary")
        ms = decode_payloads(df).selectExpr("unix_millis(transaction_date) AS ms").first()["ms"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ms == 1710037800000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["seq"]: r for r in decoding.decode_transactions(spark, data_dir).collect()}
    raw = spark.read.parquet(os.path.join(data_dir, "tx_messages.parquet")).select("seq", "value").collect()
    assert len(got) == len(raw)
    mismatches = []
    for r in raw:
        want = brute_force.decode(r["value"])
        row = got[r["seq"]]
        if (want is not None) != row["accepted"]:
            mismatches.append((r["seq"], row["reject_reason"], r["value"][:200] if r["value"] else r["value"]))
            continue
        if want is None:
            continue
        for name in PAYLOAD_NAMES:
            col = CAMEL_TO_SNAKE[name]
            if name == "transactionDate":
                assert _ms(row) == want[name], r["value"]
            elif name in ("productPrice", "totalAmount"):
                assert row[col] == pytest.approx(want[name], rel=0, abs=0), r["value"]
            else:
                assert row[col] == want[name], (col, r["value"])
    assert not mismatches, mismatches[:5]


def test_validate_counts_add_up(spark, sf001):
    row = decoding.validate_transactions(spark, sf001).first()
    assert row["accepted"] + row["rejected"] == row["messages"]
    assert row["rejected"] > 0


def test_validate_fail_fast(spark, sf001):
    with pytest.raises(Exception):
        decoding.validate_transactions(spark, sf001, fail_fast=True).collect()


def test_quarantine_holds_exactly_the_rejects(spark, sf001):
    decoded = decoding.decode_transactions(spark, sf001)
    rejected = {r["seq"] for r in decoded.where("NOT accepted").collect()}
    quarantined = decoding.quarantine_rejects(spark, sf001).collect()
    assert {r["seq"] for r in quarantined} == rejected
    assert all(r["reject_reason"] for r in quarantined)


def test_field_null_counts_has_every_field(spark, sf001):
    rows = decoding.field_null_counts(spark, sf001).collect()
    assert sorted(r["field_name"] for r in rows) == sorted(PAYLOAD_NAMES)
    assert len({r["objects"] for r in rows}) == 1


def test_unknown_field_names_are_case_sensitive(spark, sf001):
    names = {r["field_name"] for r in decoding.unknown_field_names(spark, sf001).collect()}
    assert names and not names & set(PAYLOAD_NAMES)


def test_fail_fast_names_the_bad_record(spark):
    df = spark.createDataFrame([(1, _msg(BASE + ',"transactionDate":1')), (2, b"null")], "seq long, value binary")
    from kassa.operators.decoding import validate_transactions

    assert validate_transactions(df).first()["rejected"] == 1
    with pytest.raises(Exception, match="seq=2"):
        validate_transactions(df, fail_fast=True).collect()


def test_dates_beyond_four_digit_years(spark):
    from kassa.functions.dates import date_iso, date_text

    value = _msg(BASE + ',"transactionDate":253402300800000')
    row = decode_payloads(spark.createDataFrame([(value,)], "value binary")).select(
        "accepted", date_iso("transaction_date").alias("iso"), date_text("transaction_date").alias("text")
    ).first()
    assert tuple(row) == (True, "10000-01-01T00:00:00", "Sat Jan 01 00:00:00 UTC 10000")
