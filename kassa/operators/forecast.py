"""Forecasts and anomaly flags over the daily sales series.

The daily series has one row per day, so it is small next to the records it
summarises; still, no step gathers it into one partition. Rolling statistics
come from an equi-join of each day with its trailing days (each day fans out
to a fixed number of later days), and model parameters are aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HISTORY_DAYS = 28
DEFAULT_HORIZON_DAYS = 28
DEFAULT_Z = 3.0


def _every_day(daily: DataFrame) -> DataFrame:
    """``daily`` with a zero total for each calendar day without sales between its first and last."""
    days = daily.agg(F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last")).where("_first is not null")
    calendar = days.select(F.explode(F.sequence("_first", "_last")).alias("transaction_date"))
    return calendar.join(daily, "transaction_date", "left").select("transaction_date", F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"))


def _trailing(daily: DataFrame, days: int) -> DataFrame:
    """Each day joined with the totals of the ``days`` calendar days before it."""
    past = daily.select(
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_lag"),
        F.col("transaction_date").alias("_past_date"),
        F.col("total_sales").alias("_past_sales"),
    ).select(F.date_add("_past_date", F.col("_lag")).alias("transaction_date"), "_past_sales", "_lag")
    return past


def anomalous_sales_days(
    daily: DataFrame, history_days: int = DEFAULT_HISTORY_DAYS, z_threshold: float = DEFAULT_Z
) -> DataFrame:
    """Flag days whose total departs sharply from the trailing ``history_days`` days.

    ``daily`` has transaction_date and total_sales. Every calendar day from the
    first to the last is judged; days without sales count as zero, so a sudden
    stop is flagged too. A day is flagged
    when it lies more than ``z_threshold`` standard deviations from the
    trailing mean; days with less than a full week of history are not flagged.
    """
    daily = _every_day(daily)
    window = _trailing(daily, history_days).groupBy("transaction_date").agg(
        F.sum("_past_sales").alias("_s1"),
        F.sum(F.col("_past_sales") * F.col("_past_sales")).alias("_s2"),
        F.max("_lag").alias("_span"),
    )
    first_day = daily.agg(F.min("transaction_date")).scalar()
    n = F.least(F.lit(history_days), F.datediff("transaction_date", first_day)).cast("double")
    mean = F.try_divide(F.col("_s1"), n)
    var = F.greatest(F.try_divide(F.col("_s2"), n) - mean * mean, F.lit(0.0))
    joined = daily.join(window, "transaction_date", "left").fillna(0.0, ["_s1", "_s2"])
    scored = joined.select(
        "transaction_date",
        "total_sales",
        n.alias("history_days"),
        mean.alias("expected_sales"),
        F.sqrt(var).alias("stddev_sales"),
    )
    z = F.try_divide(F.col("total_sales") - F.col("expected_sales"), F.col("stddev_sales"))
    return scored.select(
        "transaction_date",
        "total_sales",
        "expected_sales",
        "stddev_sales",
        F.when(F.col("stddev_sales") > 0, z).alias("z_score"),
        (
            (F.col("history_days") >= 7)
            & F.coalesce(F.abs(z) > F.lit(z_threshold), (F.col("stddev_sales") == 0) & (F.col("total_sales") != F.col("expected_sales")))
        ).alias("is_anomaly"),
    )


def daily_sales_forecast(
    daily: DataFrame, history_days: int = 8 * 7, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Forecast the next ``horizon_days`` days after the last day with sales.

    The model is a least-squares linear trend over the last ``history_days``
    days plus a weekday effect (the mean residual per weekday over the same
    days). Missing days in the history count as zero sales. Returns one row
    per forecast day with the trend, weekday effect and forecast.
    """
    last_day = daily.agg(F.max("transaction_date")).scalar()
    hist = _every_day(daily).where(F.datediff(last_day, "transaction_date") < history_days).select(
        "transaction_date",
        F.col("total_sales").alias("y"),
        F.datediff("transaction_date", last_day).cast("double").alias("x"),
        F.dayofweek("transaction_date").alias("weekday"),
    )
    fit = hist.agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept")
    )
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    trend = F.coalesce(intercept, F.lit(0.0)) + F.coalesce(slope, F.lit(0.0)) * F.col("x")
    effects = hist.groupBy("weekday").agg(F.avg(F.col("y") - trend).alias("weekday_effect"))
    future = (
        daily.agg(F.max("transaction_date").alias("_last"))
        .select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("transaction_date"))
        .select(
            "transaction_date",
            F.datediff("transaction_date", last_day).cast("double").alias("x"),
            F.dayofweek("transaction_date").alias("weekday"),
        )
    )
    return (
        future.join(effects, "weekday", "left")
        .select(
            "transaction_date",
            F.col("x").cast("int").alias("days_ahead"),
            trend.alias("trend_sales"),
            F.coalesce("weekday_effect", F.lit(0.0)).alias("weekday_effect"),
        )
        .withColumn("forecast_sales", F.col("trend_sales") + F.col("weekday_effect"))
    )
