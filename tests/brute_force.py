"""Plain-Python versions of the jobs, written from the rules, used as test oracles."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq

FIELDS = [
    "transactionId", "productId", "productName", "productCategory", "productPrice", "productQuantity",
    "productBrand", "totalAmount", "currency", "customerId", "transactionDate", "paymentMethod",
]
STRINGS = ["transactionId", "productId", "productName", "productCategory", "productBrand", "currency", "customerId", "paymentMethod"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")


class Reject(Exception):
    pass


def _no_constants(name):
    raise Reject("non-numeric constant")


def _number(v):
    if v is None:
        return 0.0
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise Reject("not a number")
    if isinstance(v, (int, float)):
        return float(v)
    s = v.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(NaN|Infinity)", s):
        raise Reject("not a number")
    return float(s)


def _date_ms(v):
    if isinstance(v, bool) or v is None:
        raise Reject("date")
    if isinstance(v, int):
        ms = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            raise Reject("date")
        ms = int(v)
    elif isinstance(v, str) and ISO.match(v):
        s = v
        if s.endswith("Z"):
            s = s[:-1] + "+00:00"
        m = re.match(r"^(.*T\d{2}:\d{2}(?::\d{2})?)(\.\d+)?(.*)$", s)
        base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
        if re.fullmatch(r"[+-]\d{4}", zone):
            zone = zone[:3] + ":" + zone[3:]
        elif re.fullmatch(r"[+-]\d{2}", zone):
            zone = zone + ":00"
        try:
            dt = datetime.fromisoformat(base + zone)
        except ValueError:
            raise Reject("date") from None
        if dt.tzinfo is None:
            dt = dt.replace(tzinfo=timezone.utc)
        micros = int(frac[1:7].ljust(6, "0")) if frac else 0
        epoch_s = (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds()
        ms = int(round(epoch_s)) * 1000 + micros // 1000
    else:
        raise Reject("date")
    # What a timestamp of microseconds can hold.
    if abs(ms) > (2**63 - 1) // 1000:
        raise Reject("date range")
    return ms


def decode(value: bytes | None, ignore_unknown: bool = False) -> dict | None:
    """The decoded record as a dict of camelCase fields, or None when rejected."""
    try:
        if value is None or len(value) == 0:
            raise Reject("empty")
        text = value.decode("utf-8")
        obj, _ = json.JSONDecoder(parse_constant=_no_constants).raw_decode(text.lstrip(" \t\r\n"))
        if not isinstance(obj, dict):
            raise Reject("not an object")
        if ignore_unknown:
            obj = {name: obj[name] for name in obj if name in FIELDS}
        if set(obj) - set(FIELDS):
            raise Reject("unknown")
        for req in ("transactionId", "productCategory", "transactionDate"):
            if obj.get(req) is None:
                raise Reject("missing")
        out = {}
        for f in STRINGS:
            v = obj.get(f)
            if isinstance(v, (dict, list)):
                v = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            elif isinstance(v, bool):
                v = "true" if v else "false"
            elif v is not None and not isinstance(v, str):
                v = str(v)
            if v is not None and len(v) > 255:
                raise Reject("long")
            out[f] = v
        out["transactionDate"] = _date_ms(obj.get("transactionDate"))
        for f in ("productPrice", "totalAmount"):
            x = _number(obj.get(f))
            if math.isnan(x) or math.isinf(x) or abs(x) >= 1e22:
                raise Reject("amount")
            out[f] = x
        q = _number(obj.get("productQuantity"))
        if math.isnan(q) or math.isinf(q) or not (-(2**31) - 1 < q < 2**31):
            raise Reject("quantity")
        out["productQuantity"] = int(q)
        return out
    except (Reject, ValueError, UnicodeDecodeError, RecursionError):
        return None


def exact_sum(values) -> float:
    return float(sum((Decimal(repr(v)).quantize(Decimal("0.000001")) for v in values), Decimal(0)))


def accepted_records(data_dir: str, ignore_unknown: bool = False) -> list[dict]:
    """All accepted records of the stored messages in ``seq`` order, with ``seq`` and ``broker_ts``."""
    rows = pq.read_table(f"{data_dir}/tx_messages.parquet", columns=["seq", "value", "broker_ts"]).to_pylist()
    decoded = [(r, decode(r["value"], ignore_unknown)) for r in sorted(rows, key=lambda r: r["seq"])]
    return [{**d, "seq": r["seq"], "broker_ts": r["broker_ts"]} for r, d in decoded if d]


def latest_records(records: list[dict]) -> list[dict]:
    """The record with the largest ``seq`` of each transaction id."""
    return list({r["transactionId"]: r for r in sorted(records, key=lambda r: r["seq"])}.values())
