"""Decode raw JSON payloads into typed transaction columns.

The payload rules:

* The value is UTF-8 JSON holding one object; text after the closing brace is
  ignored. Null, empty, malformed or single-quoted values, JSON ``null`` and
  arrays are rejected.
* Field names must be among the twelve camelCase transaction fields, matched
  case-sensitively.
* Numbers may be quoted if they are written as decimals. A missing or null number becomes 0. A price or amount
  must be finite and below 1e22 in magnitude; a quantity drops its fraction
  toward zero and must fit an int.
* Missing or null strings become null; an object or array given for a string
  is kept as its JSON text. Strings over 255 characters are rejected.
* ``transactionId``, ``productCategory`` and ``transactionDate`` must be
  present and not null.
* A date is either a JSON number of epoch milliseconds (a fraction is
  dropped) or an ISO date with a time. Zone-less times are UTC, offsets
  apply, and times are truncated to milliseconds.

Each payload is parsed once by ``from_json`` with every field read as text
(numbers as written, objects as compact JSON), strict about quotes and
non-numeric tokens, and once more by the streaming ``json_object_keys`` to see
which names are present. Conversions are built-in expressions, so the whole
decode runs inside one generated code stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.schemas import (
    CAMEL_TO_SNAKE,
    INT_PAYLOAD_FIELDS,
    MAX_ABS_AMOUNT,
    MAX_STRING_LENGTH,
    PAYLOAD_NAMES,
    REAL_PAYLOAD_FIELDS,
    REQUIRED_PAYLOAD_FIELDS,
    STRING_PAYLOAD_FIELDS,
)

# ISO date with time: date, 'T', hours and minutes, optional seconds and
# fraction, optional zone (Z or an offset).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"
JSON_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"
# Letters that a cast to double takes in suffixes, hexadecimal numbers and names of infinity.
NOT_DECIMAL = r"[dfxpDFXP]"
# The milliseconds that a timestamp can hold.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

PAYLOAD_TEXT_SCHEMA = ", ".join(f"`{n}` STRING" for n in PAYLOAD_NAMES) + ", `_corrupt_record` STRING"
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
}

_P = "__kassa_"
TEXT, OBJ, KEYS, IS_OBJECT = f"{_P}text", f"{_P}obj", f"{_P}keys", f"{_P}is_object"


def parse_payloads(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed payload: its text, its fields as text, its top-level names
    and whether it is one well-formed JSON object."""
    text = F.col(value_col).cast("string")
    staged = df.select(
        "*",
        text.alias(TEXT),
        F.from_json(text, PAYLOAD_TEXT_SCHEMA, STRICT_JSON_OPTIONS).alias(OBJ),
        F.json_object_keys(text).alias(KEYS),
    )
    is_object = (
        F.col(KEYS).isNotNull() & F.col(OBJ).isNotNull() & F.col(f"{OBJ}._corrupt_record").isNull()
    )
    return staged.withColumn(IS_OBJECT, is_object)


def field_text(name: str) -> Column:
    """A payload field as text; null when missing or JSON null."""
    return F.col(f"{OBJ}.`{name}`")


def field_present(name: str) -> Column:
    """The payload object has a member with exactly this name."""
    return F.array_contains(F.col(KEYS), F.lit(name))


def _x(name: str) -> str:
    return f"{_P}x_{name}"


def _number(name: str) -> Column:
    """A number field as a double: 0 when missing or null, null when not a number."""
    s = field_text(name)
    return F.when(s.isNull(), F.lit(0.0)).when(~s.rlike(NOT_DECIMAL), s.try_cast("double"))


def number_millis(s: Column) -> Column:
    """Epoch milliseconds from the text of a JSON number, without its fraction; null if it is none or no timestamp can hold it."""
    whole = F.coalesce(F.when(s.rlike(r"^-?\d+$"), s.try_cast("bigint")), s.try_cast("double").try_cast("bigint"))
    return F.when(s.rlike(JSON_NUMBER) & whole.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), whole)


def _date_millis(name: str = "transactionDate") -> Column:
    """Epoch milliseconds of the date field, null when it is not a valid date."""
    s = field_text(name)
    # Spark's cast needs seconds when a zone follows, so a minute-precision
    # time gets ":00"; a zone-less time is UTC.
    full = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?=$|[Z+-])", "$1:00")
    with_zone = F.when(full.rlike(ISO_ZONE_SUFFIX), full).otherwise(F.concat(full, F.lit("Z")))
    # A field read as DOUBLE takes JSON numbers only, never quoted ones. That second
    # parse runs just for the few dates whose text looks like a number.
    is_number = F.from_json(F.col(TEXT), f"`{name}` DOUBLE", STRICT_JSON_OPTIONS)[name].isNotNull()
    return F.when(s.rlike(JSON_NUMBER), F.when(is_number, number_millis(s))).when(
        s.rlike(ISO_DATE_TIME), F.unix_millis(with_zone.try_cast("timestamp"))
    )


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, null when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def decode_payloads(df: DataFrame, value_col: str = "value", ignore_unknown: bool = False) -> DataFrame:
    """Add ``accepted``, ``reject_reason`` and the twelve typed fields to ``df``.

    ``value_col`` holds the raw payload bytes. Other columns pass through
    unchanged. A rejected row has null fields and a reason naming the first
    broken rule; an accepted row has a null reason. With ``ignore_unknown``, names
    that are no transaction field are passed over with their values.
    """
    keep = list(df.columns)
    parsed = parse_payloads(df, value_col)

    values: dict[str, Column] = {}
    for n in STRING_PAYLOAD_FIELDS:
        values[n] = field_text(n)
    for n in REAL_PAYLOAD_FIELDS + INT_PAYLOAD_FIELDS:
        values[n] = _number(n)
    values["transactionDate"] = _date_millis()
    converted = parsed.select(
        *keep,
        TEXT,
        KEYS,
        IS_OBJECT,
        *[values[n].alias(_x(n)) for n in PAYLOAD_NAMES],
        *[field_text(n).isNull().alias(f"{_P}absent_{n}") for n in REQUIRED_PAYLOAD_FIELDS],
    )

    def x(n: str) -> Column:
        return F.col(_x(n))

    raw = F.col(value_col)
    allowed = F.array(*[F.lit(n) for n in PAYLOAD_NAMES])
    checks: list[tuple[Column, str]] = [
        (raw.isNull(), "null value"),
        (F.length(raw) == 0, "empty value"),
        (~F.expr(f"is_valid_utf8(`{TEXT}`)"), "invalid UTF-8"),
        (~F.col(IS_OBJECT), "not one well-formed JSON object"),
    ]
    if not ignore_unknown:
        checks.append((F.size(F.array_except(F.col(KEYS), allowed)) > 0, "unknown field name"))
    for n in REQUIRED_PAYLOAD_FIELDS:
        checks.append((F.col(f"{_P}absent_{n}"), f"missing {n}"))
    date_ms = x("transactionDate")
    checks.append((date_ms.isNull(), "invalid transactionDate"))
    for n in REAL_PAYLOAD_FIELDS:
        v = x(n)
        checks.append((v.isNull() | F.isnan(v) | (F.abs(v) >= F.lit(MAX_ABS_AMOUNT)), f"invalid {n}"))
    for n in INT_PAYLOAD_FIELDS:
        v = x(n)
        in_range = (v > F.lit(INT_MIN - 1.0)) & (v < F.lit(INT_MAX + 1.0))
        checks.append((v.isNull() | F.isnan(v) | ~in_range, f"invalid {n}"))
    for n in STRING_PAYLOAD_FIELDS:
        checks.append((F.coalesce(F.length(x(n)) > MAX_STRING_LENGTH, F.lit(False)), f"{n} over {MAX_STRING_LENGTH} characters"))

    assessed = converted.select(
        *keep, *[x(n) for n in PAYLOAD_NAMES], _first_failure(checks).alias("reject_reason")
    )
    # Emit the assessed rows through a one-row generator. Catalyst cannot push a
    # predicate on a generator's output beneath it, so a later filter such as
    # ``accepted`` reads these values instead of being rewritten in terms of
    # the parse, which would parse every payload again for each use.
    fenced = assessed.select(F.inline(F.array(F.struct(*[F.col(c) for c in assessed.columns]))))

    ok = F.col("reject_reason").isNull()
    out = []
    for n in PAYLOAD_NAMES:
        v = x(n)
        if n == "transactionDate":
            v = F.timestamp_millis(v)
        elif n in INT_PAYLOAD_FIELDS:
            v = v.try_cast("int")
        out.append(F.when(ok, v).alias(CAMEL_TO_SNAKE[n]))
    return fenced.select(*keep, ok.alias("accepted"), "reject_reason", *out)
