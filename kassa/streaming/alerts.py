"""Alerts on the stream of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from kassa.operators import payments
from kassa.schemas import TableLayout
from kassa.session import materialize
from kassa.streaming.jobs import GROWING_STATE, Carried, StreamRun, accepted_stream, run_until_caught_up

ALERTS = TableLayout(
    "unusual_payments",
    StructType(
        [
            StructField("seq", LongType()),
            *[StructField(name, StringType()) for name in ("transaction_id", "customer_id", "currency")],
            StructField("transaction_date", TimestampType()),
            StructField("total_amount", DoubleType()),
            StructField("earlier_payments", LongType()),
            StructField("usual_amount", DoubleType()),
            StructField("ratio", DoubleType()),
        ]
    ),
    ("seq",),
)
LAST_SEQ = StructType([StructField("last_seq", LongType())])
#: Micro-batches between two that hand on the history of all customers; the others hand on what they changed.
WHOLE_EVERY = 50


def stream_unusual_payments(
    spark: SparkSession, data_dir: str, at_least: int = 5, times: float = 5.000001, run: StreamRun | None = None
) -> DataFrame:
    """Publish an alert for every payment of more than ``times`` what its customer paid on average before, to catch stolen payment details.

    Only the first accepted record of a transaction counts, and only positive amounts are payments. Customers are judged in each currency, once
    they made ``at_least`` so many payments in it. Each alert appears in the micro-batch of its payment and is never changed.

    The stream comes in ``seq`` order. Spark's state store remembers the first record of every transaction. What customers
    paid so far goes from one micro-batch to the next with the stream's checkpoint.
    """
    run = run or StreamRun(spark, data_dir, "payments")
    alerts, checkpoint = run.log_table(ALERTS), run.checkpoint("payments")
    history, mark = (
        Carried(spark, checkpoint, "history", payments.HISTORY, max_files=None, whole_every=WHOLE_EVERY),
        Carried(spark, checkpoint, "mark", LAST_SEQ),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        before = mark.before(batch_id).agg(F.max("last_seq")).first()[0]
        # Records of known transactions come back with their first record, which an earlier micro-batch has judged.
        first = batch.select("first.*").where(F.lit(before is None) | (F.col("seq") > F.lit(before)))
        known = payments.latest_history(history.before(batch_id))
        judged = materialize(payments.with_history(first.where("total_amount > 0 and customer_id is not null"), known))
        alerts.add(payments.unusual(judged, at_least, times))
        changed = payments.history_after(judged)
        history.leave(payments.latest_history(known.unionByName(changed)) if history.is_whole(batch_id) else changed, batch_id)
        mark.leave(batch.agg(F.greatest(F.max("last_seq"), F.lit(before)).alias("last_seq")), batch_id)

    record = F.struct("seq", *[name for name in ALERTS.columns[1:6]])
    records = accepted_stream(run.stream()).groupBy("transaction_id").agg(F.min(record).alias("first"), F.max("seq").alias("last_seq"))
    run_until_caught_up(records.writeStream.outputMode("update").foreachBatch(sink), checkpoint, GROWING_STATE)
    return alerts.read()
