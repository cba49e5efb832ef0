"""Daily volume forecasting per transaction type."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofweek,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    percentile,
    try_divide,
    when,
)

from tallyhouse.functions.measures import zero_if_null, sum_money_or_zero
from tallyhouse.functions.times import day_of, start_of_day
from tallyhouse.operators.stack import union_all
from tallyhouse.schema import TRANSACTION_TYPES

# Cap daily volumes at this quantile of their type's history so that a single huge payment does
# not distort the forecast.
_CAP_QUANTILE = 0.97
_RECENT_DAYS = 28
# Percentiles require integer weights. The latest day gets this weight, decaying to a minimum of 1.
_FULL_WEIGHT = 1000


def daily_volume_forecast(
    transactions: DataFrame,
    start: date,
    horizon_days: int = 30,
    half_life_days: int = 364,
) -> DataFrame:
    """Forecast daily volume for ``horizon_days`` days from ``start``, using all earlier history.

    The forecast is a weekday factor times the type's level. Factors are pooled across types for
    stability, and the level is a median, which minimises absolute error. Corrections for the type's
    own weekly seasonality and its last four weeks apply to the extent that they exceed its noise.
    Weights decay exponentially, halving every ``half_life_days`` before the latest historical day.

    The output also includes ``actual_volume`` and a seasonal naive ``baseline_volume``: the volume
    on the same weekday in the last week before ``start``.

    Transactions are aggregated once, to one row per type and day, before the window functions run.
    """
    day = col("day")
    volume = col("volume")
    past_volume = col("past")
    type_window = Window.partitionBy("transaction_type")
    weekday_window = Window.partitionBy("weekday")
    type_weekday_window = Window.partitionBy("transaction_type", "weekday")

    def in_last_days(num_days: int) -> Column:
        return datediff(lit(start), day).between(1, num_days)

    # Treat a day with no rows of any type as missing data rather than zero volume.
    is_history = (day < lit(start)) & col("has_rows")
    age_days = datediff(F.max(when(is_history, day)).over(type_window), day)
    weight = greatest(
        ceil(_FULL_WEIGHT * F.pow(0.5, age_days / half_life_days)), lit(1)
    )
    residual = col("residual")
    residual_diff = residual - lag(residual).over(type_window.orderBy(day))
    seasonality = _shrunk_median_residual(residual, type_weekday_window)
    drift = _shrunk_median_residual(
        when(in_last_days(_RECENT_DAYS), residual), type_window
    )
    return (
        _build_daily_volumes(transactions, start - timedelta(days=7), 7 + horizon_days)
        .withColumn("weekday", dayofweek(day))
        .withColumn("past", when(is_history, volume.cast("double")))
        .withColumn("weight", when(is_history, weight).otherwise(0))
        .withColumn(
            "cap", _weighted_percentile(past_volume, _CAP_QUANTILE, type_window)
        )
        .withColumn("capped", when(past_volume.isNotNull(), least(past_volume, "cap")))
        .withColumn(
            "relative", try_divide("capped", _weighted_mean("capped", type_window))
        )
        .withColumn(
            "factor", coalesce(_weighted_mean("relative", weekday_window), lit(1.0))
        )
        .withColumn(
            "level",
            _weighted_percentile(try_divide(past_volume, "factor"), 0.5, type_window),
        )
        .withColumn("usual", col("level") * col("factor"))
        .withColumn("residual", try_divide("capped", "usual") - 1)
        .withColumn("step", residual_diff)
        .withColumn("noise", avg(F.pow("step", 2) / 2).over(type_window))
        .select(
            "transaction_type",
            day.alias("forecast_day"),
            volume.alias("actual_volume"),
            F.max(when(in_last_days(7), volume))
            .over(type_weekday_window)
            .alias("baseline_volume"),
            zero_if_null(col("usual") * (1 + seasonality) * (1 + drift)).alias(
                "forecast_volume"
            ),
        )
        .filter(col("forecast_day") >= lit(start))
    )


def _weighted_percentile(value: Column, quantile: float, window: WindowSpec) -> Column:
    return percentile(value, quantile, col("weight")).over(window)


def _weighted_mean(col_name: str, window: WindowSpec) -> Column:
    weight = when(isnotnull(col_name), col("weight"))
    return try_divide(
        F.sum(weight * col(col_name)).over(window), F.sum(weight).over(window)
    )


def _shrunk_median_residual(residual: Column, window: WindowSpec) -> Column:
    """Shrink the window's median residual toward 0, returning 0 within about two standard errors."""
    median = percentile(residual, 0.5).over(window)
    # The sample median has about 1.5 times the variance of the sample mean.
    variance = try_divide(1.5 * col("noise"), count(residual).over(window))
    return zero_if_null(
        median * greatest(1 - try_divide(4 * variance, median * median), lit(0))
    )


def _build_daily_volumes(
    transactions: DataFrame, start: date, num_days: int
) -> DataFrame:
    """Sum daily volume per known type for ``num_days`` from ``start`` and earlier days with data."""
    txn_type = col("transaction_type")
    observed = transactions.filter(
        (col("transaction_date") < start_of_day(start + timedelta(days=num_days)))
        & txn_type.isin(*TRANSACTION_TYPES)
    ).select(txn_type, day_of("transaction_date").alias("day"), "amount")
    date_spine = transactions.sparkSession.range(num_days, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("day")
    )
    volume_exprs = [
        sum_money_or_zero(when(txn_type == name, col("amount"))).alias(name)
        for name in TRANSACTION_TYPES
    ]
    return (
        union_all([observed, date_spine])
        .groupBy("day")
        .agg((count(txn_type) > 0).alias("has_rows"), *volume_exprs)
        .unpivot(
            ["day", "has_rows"], list(TRANSACTION_TYPES), "transaction_type", "volume"
        )
    )
