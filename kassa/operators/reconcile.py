"""Compare stored tables with totals recomputed from the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_TOLERANCE = 0.005


def reconcile_day_totals(stored: DataFrame, computed: DataFrame, tolerance: float = MATCH_TOLERANCE) -> DataFrame:
    """Per day in either table: both values, their difference and a status.

    ``status`` is ``only_stored``, ``only_computed``, ``match`` (difference at
    most ``tolerance``) or ``differs``.
    """
    s = stored.select("transaction_date", F.col("total_sales").alias("stored_total"))
    c = computed.select("transaction_date", F.col("total_sales").alias("computed_total"))
    joined = s.join(c, "transaction_date", "full_outer")
    diff = F.col("computed_total") - F.col("stored_total")
    status = (
        F.when(F.col("computed_total").isNull(), "only_stored")
        .when(F.col("stored_total").isNull(), "only_computed")
        .when(F.abs(diff) <= F.lit(tolerance), "match")
        .otherwise("differs")
    )
    return joined.select("transaction_date", "stored_total", "computed_total", diff.alias("difference"), status.alias("status"))
