"""Recurring loads into lasting targets, and the replay of quarantined records.

Both rest on keyed tables in which the latest record of a key counts whenever it is written. So
a run that died half-way is simply repeated, and a finished one changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kassa.functions.dates import utc_date
from kassa.functions.decode import decode_payloads
from kassa.operators import totals
from kassa.operators.latest import transaction_versions
from kassa.plans.documents import document_versions, open_index
from kassa.plans.targets import existing_rows, open_target
from kassa.schemas import (
    CATEGORY_TOTALS_TABLE,
    COLUMN_NAMES,
    DAY_TOTALS_TABLE,
    MONTH_TOTALS_TABLE,
    TRANSACTIONS_TABLE,
    TableLayout,
)
from kassa.session import materialize, new_run_dir
from kassa.sinks.console import print_in_full
from kassa.sinks.keyed_table import ORDER, KeyedTable
from kassa.sources.tables import read_messages

POSITION = ["seq", "kafka_partition", "kafka_offset", "broker_ts"]
QUARANTINE = TableLayout(
    "quarantine",
    StructType(
        [
            StructField("seq", LongType()),
            StructField("kafka_partition", IntegerType()),
            StructField("kafka_offset", LongType()),
            StructField("broker_ts", TimestampType()),
            StructField("value", BinaryType()),
            StructField("reject_reason", StringType()),
        ]
    ),
    ("seq",),
)
JOURNAL = TableLayout(
    "journal",
    StructType(
        [
            StructField("run_start", DateType()),
            *[StructField(n, LongType()) for n in ("messages", "accepted", "rejected", "inserted", "replaced", "table_rows")],
            StructField("sales_to_date", DoubleType()),
            StructField("finished", BooleanType()),
        ]
    ),
    ("run_start",),
)
#: Each run's own amounts: a repeated run replaces them instead of adding them again.
RUN_AMOUNTS = TableLayout(
    "amounts",
    StructType([StructField("run_start", DateType()), *[f for f in totals.DAY_AMOUNTS.fields if f.name not in ORDER]]),
    ("run_start", "category", "transaction_date"),
)


def _own_table(spark: SparkSession, folder: str, layout: TableLayout, max_files: int | None = None) -> KeyedTable:
    table = KeyedTable(spark, f"{folder}/{layout.name}", layout, max_files)
    table.create_if_absent()
    return table


class ScheduledLoads:
    """The application's lasting targets in ``folder``, loaded one period of messages at a time."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        """Targets that don't exist yet begin with the rows and documents stored in ``data_dir``."""
        self.transactions, self.category, self.day, self.month = (
            open_target(spark, data_dir, layout, f"{folder}/{layout.name}")
            for layout in (TRANSACTIONS_TABLE, CATEGORY_TOTALS_TABLE, DAY_TOTALS_TABLE, MONTH_TOTALS_TABLE)
        )
        self.index = open_index(spark, data_dir, f"{folder}/index")
        self.quarantine = _own_table(spark, folder, QUARANTINE)
        self.amounts = _own_table(spark, folder, RUN_AMOUNTS, max_files=4)
        self.journal = _own_table(spark, folder, JOURNAL, max_files=1)

    def run(self, run_start, messages: DataFrame, show: bool = True) -> None:
        """Load the ``messages`` of the period that begins on ``run_start`` into every target."""
        entry = self.journal.read().where(F.col("run_start") == F.lit(run_start)).first()
        if entry and entry["finished"]:
            return
        decoded = materialize(decode_payloads(messages.select(*POSITION, "value")))
        accepted = decoded.where("accepted").select("seq", *COLUMN_NAMES)
        if show:
            print_in_full(accepted, run_start)
        new = totals.added_day_amounts(None, accepted).withColumn("run_start", F.lit(run_start))
        self.amounts.merge(new)
        if not entry:
            # Written before the targets change: a repeated run can no longer tell what they held.
            self.journal.merge(self._figures(run_start, decoded, accepted).withColumn("finished", F.lit(False)).withColumn("version", F.lit(0)))
        self.quarantine.merge(decoded.where("not accepted"))
        self.transactions.merge(transaction_versions(accepted))
        self.index.merge(document_versions(accepted))
        for table, rows in zip((self.category, self.day, self.month), totals.totals_of_day_amounts(self.amounts.rows())):
            table.merge(rows)
        figures = self.journal.read().where(F.col("run_start") == F.lit(run_start))
        self.journal.merge(figures.withColumn("finished", F.lit(True)).withColumn("version", F.lit(1)))

    def _figures(self, run_start, decoded: DataFrame, accepted: DataFrame) -> DataFrame:
        """The journal's row for a run that has not touched the transactions table yet."""
        ids = id_figures(self.transactions.read(), accepted)
        sales = self.amounts.read().where(F.col("run_start") <= F.lit(run_start)).agg(F.coalesce(F.sum("total").cast("double"), F.lit(0.0)).alias("sales_to_date"))
        messages = decoded.agg(
            F.lit(run_start).alias("run_start"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
        # One row each.
        return messages.crossJoin(ids).crossJoin(sales)


def id_figures(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row: how many ids of ``accepted`` the transactions ``table`` lacks or holds, and its rows with those it lacks.

    The ids are grouped and not joined, since a join may send all ids of a table to the driver and on to every task.
    """
    held = table.select("transaction_id", F.lit(True).alias("held"), F.lit(False).alias("sent"))
    sent = accepted.select("transaction_id", F.lit(False).alias("held"), F.lit(True).alias("sent"))
    ids = held.unionByName(sent).groupBy("transaction_id").agg(F.bool_or("held").alias("held"), F.bool_or("sent").alias("sent"))
    return ids.agg(
        F.count_if(~F.col("held")).alias("inserted"), F.count_if(F.col("held") & F.col("sent")).alias("replaced"), F.count(F.lit(1)).alias("table_rows")
    )


def scheduled_loads(
    spark: SparkSession,
    data_dir: str,
    period: str = "year",
    messages: DataFrame | None = None,
    folder: str | None = None,
    show: bool = True,
) -> DataFrame:
    """Run the whole application period after period into the same lasting targets; returns the journal of its runs.

    Each run takes the messages that the broker stored in one UTC ``period`` (a unit of ``date_trunc``), oldest
    first: it prints the accepted records, quarantines the others, upserts the transactions and the three
    totals tables and indexes the transactions. The first run starts from the stored tables. With a ``folder``, later calls go
    on there and leave finished periods alone. ``messages`` can be any table of raw messages, such as those of
    ``kafka_messages``.

    ``inserted`` and ``replaced`` count the accepted ids that the transactions table lacked or held before the run,
    ``table_rows`` is its size afterwards, and ``sales_to_date`` totals all accepted records up to this run.
    """
    messages = read_messages(spark, data_dir, [*POSITION, "value"]) if messages is None else messages
    loads = ScheduledLoads(spark, data_dir, folder or new_run_dir(spark, "scheduled"))
    start = F.to_date(F.date_trunc(period, utc_date("broker_ts").cast("timestamp")))
    starts = [row[0] for row in messages.select(start).distinct().collect()]
    for run_start, end in pairwise([*sorted(starts), date(9999, 1, 1)]):
        # A plain range of times, which the scan uses to skip other periods.
        begin, end = (datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in (run_start, end))
        loads.run(run_start, messages.where((F.col("broker_ts") >= F.lit(begin)) & (F.col("broker_ts") < F.lit(end))), show)
    return loads.journal.read().where("finished").drop("finished")


REPLAYED_TRANSACTIONS = TableLayout(
    "transactions", StructType([*TRANSACTIONS_TABLE.schema.fields, StructField("replayed", BooleanType())]), TRANSACTIONS_TABLE.key
)


def replay_quarantine(quarantine: KeyedTable, transactions: KeyedTable) -> None:
    """Decode all quarantined records again with unknown names ignored, and upsert those now accepted.

    Only records that are still rejected stay in quarantine, with the reason that holds now.
    """
    decoded = materialize(decode_payloads(quarantine.read().drop("reject_reason"), ignore_unknown=True))
    accepted = decoded.where("accepted").select("seq", *COLUMN_NAMES)
    transactions.merge(transaction_versions(accepted).withColumn("replayed", F.lit(True)))
    quarantine.replace(decoded.where("not accepted"))


def quarantine_replay(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The transactions table after quarantined records were decoded again under a new rule.

    Payloads with names that are no transaction field used to be rejected; now such names are ignored.
    ``replayed`` marks rows that come from a record which was in quarantine. An old record never replaces
    a newer one, so the table is what the new rule would have given from the start. ``folder`` keeps the table and
    the quarantine.
    """
    folder = folder or new_run_dir(spark, "replay")
    transactions = KeyedTable(spark, f"{folder}/transactions", REPLAYED_TRANSACTIONS)
    quarantine = KeyedTable(spark, f"{folder}/quarantine", QUARANTINE)
    if not quarantine.exists():
        no = F.lit(False)
        decoded = decode_payloads(read_messages(spark, data_dir, [*POSITION, "value"]))
        transactions.create_if_absent(existing_rows(spark, data_dir, TRANSACTIONS_TABLE).withColumn("replayed", no))
        transactions.merge(transaction_versions(decoded.where("accepted").select("seq", *COLUMN_NAMES)).withColumn("replayed", no))
        quarantine.create_if_absent(decoded.where("not accepted"))
    replay_quarantine(quarantine, transactions)
    return transactions.read()
