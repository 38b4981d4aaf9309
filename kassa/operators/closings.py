"""Closed books: what each month's sales looked like when later months ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.dates import utc_date
from kassa.functions.money import as_amount
from kassa.operators.latest import latest_by_key
from kassa.session import materialize


def _month(ts: str) -> Column:
    return F.trunc(utc_date(ts), "month")


def sales_known_at_month_end(tx: DataFrame) -> DataFrame:
    """For every month in which records arrived, the sales of each month as known at its end.

    ``tx`` has ``broker_ts``, the time of arrival, beside the transaction fields. A closing knows what arrived before
    the month's end, and counts each transaction once, by its known record with the largest ``seq``.

    Each closing is the one before it with some changes: a transaction adds its new version and takes
    its old one away. Changes are summed per closing and month of sale, and only those sums are added up over time.
    """
    records = tx.select("transaction_id", "seq", _month("broker_ts").alias("closing"), _month("transaction_date").alias("sold"), as_amount("total_amount").alias("amount"))
    versions = latest_by_key(records, ["transaction_id", "closing"], "seq")
    earlier = Window.partitionBy("transaction_id").orderBy("closing").rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumn("old", F.max(F.struct("seq", "sold", "amount")).over(earlier))
    # An old record that arrives late changes nothing, but its month is still closed.
    counts = F.when(F.col("old").isNull() | (F.col("seq") > F.col("old.seq")), 1).otherwise(0)
    added = F.struct(F.col("sold"), counts.alias("n"), (F.col("amount") * counts).alias("amount"))
    removed = F.struct(F.col("old.sold").alias("sold"), (-counts).alias("n"), (-F.col("old.amount") * counts).alias("amount"))
    changes = versions.select("closing", F.explode(F.when(F.col("old").isNull(), F.array(added)).otherwise(F.array(added, removed))).alias("c"))
    changes = materialize(changes.groupBy("closing", "c.sold").agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("amount")))

    by_closing = Window.partitionBy("sold").orderBy("closing")
    last = changes.agg(F.max("closing")).scalar()
    known = changes.select(
        "sold",
        F.col("closing").alias("since"),
        F.coalesce(F.add_months(F.lead("closing").over(by_closing), -1), last).alias("until"),
        F.sum("n").over(by_closing).alias("transactions"),
        F.sum("amount").over(by_closing).cast("double").alias("total_sales"),
    ).where("transactions > 0")
    months = known.withColumn("closing", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    # Months in which nothing arrived have no closing.
    return months.join(changes.select("closing").distinct(), "closing", "left_semi").select(
        F.col("closing").alias("closing_month"), F.col("sold").alias("sales_month"), "transactions", "total_sales"
    )
