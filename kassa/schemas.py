"""Record layouts shared by every job.

The transaction record has twelve fields. Payloads spell them in camelCase;
tables and DataFrames use snake_case. ``seq`` (arrival order) travels beside
the fields wherever order matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve transaction fields: payload name, column name, Spark type.
TRANSACTION_FIELDS: list[tuple[str, str, DataType]] = [
    ("transactionId", "transaction_id", StringType()),
    ("productId", "product_id", StringType()),
    ("productName", "product_name", StringType()),
    ("productCategory", "product_category", StringType()),
    ("productPrice", "product_price", DoubleType()),
    ("productQuantity", "product_quantity", IntegerType()),
    ("productBrand", "product_brand", StringType()),
    ("totalAmount", "total_amount", DoubleType()),
    ("currency", "currency", StringType()),
    ("customerId", "customer_id", StringType()),
    ("transactionDate", "transaction_date", TimestampType()),
    ("paymentMethod", "payment_method", StringType()),
]

PAYLOAD_NAMES = [p for p, _, _ in TRANSACTION_FIELDS]
COLUMN_NAMES = [c for _, c, _ in TRANSACTION_FIELDS]
CAMEL_TO_SNAKE = {p: c for p, c, _ in TRANSACTION_FIELDS}
SNAKE_TO_CAMEL = {c: p for p, c, _ in TRANSACTION_FIELDS}

STRING_PAYLOAD_FIELDS = [p for p, _, t in TRANSACTION_FIELDS if isinstance(t, StringType)]
REAL_PAYLOAD_FIELDS = ["productPrice", "totalAmount"]
INT_PAYLOAD_FIELDS = ["productQuantity"]
REQUIRED_PAYLOAD_FIELDS = ["transactionId", "productCategory", "transactionDate"]

# Longest string a target column holds (VARCHAR(255)).
MAX_STRING_LENGTH = 255
# Amounts are summed as decimal(28,6), so their magnitude must stay below 1e22.
MAX_ABS_AMOUNT = 1e22

TRANSACTION_SCHEMA = StructType([StructField(c, t, True) for _, c, t in TRANSACTION_FIELDS])

RAW_MESSAGE_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("topic", StringType(), True),
        StructField("kafka_partition", IntegerType(), True),
        StructField("kafka_offset", LongType(), True),
        StructField("msg_key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("broker_ts", TimestampType(), True),
    ]
)


@dataclass(frozen=True)
class TableLayout:
    """A keyed target table: its name, columns in order and primary key."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TRANSACTIONS_TABLE = TableLayout("transactions", TRANSACTION_SCHEMA, ("transaction_id",))
CATEGORY_TOTALS_TABLE = TableLayout(
    "sales_per_category",
    StructType(
        [
            StructField("transaction_date", DateType()),
            StructField("category", StringType()),
            StructField("total_sales", DoubleType()),
        ]
    ),
    ("transaction_date", "category"),
)
DAY_TOTALS_TABLE = TableLayout(
    "sales_per_day",
    StructType([StructField("transaction_date", DateType()), StructField("total_sales", DoubleType())]),
    ("transaction_date",),
)
MONTH_TOTALS_TABLE = TableLayout(
    "sales_per_month",
    StructType(
        [
            StructField("year", IntegerType()),
            StructField("month", IntegerType()),
            StructField("total_sales", DoubleType()),
        ]
    ),
    ("year", "month"),
)

TARGET_TABLES = [TRANSACTIONS_TABLE, CATEGORY_TOTALS_TABLE, DAY_TOTALS_TABLE, MONTH_TOTALS_TABLE]
