"""Forecasts of daily volume from a bank's recent days of the same weekday."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How many of the latest days of a weekday a forecast looks at.
WEEKS = 8


def median(values: Column) -> Column:
    """The exact median of an array of volumes."""
    ordered, last = F.sort_array(values), F.size(values) - 1
    low, high = (F.get(ordered, (at / 2).cast("int")) for at in (last, last + 1))
    return ((low + high) / 2).cast("decimal(20,2)")


def forecast(daily: DataFrame, first: date, days: int, weeks: int = WEEKS) -> DataFrame:
    """bank_id, transaction_date and forecast_volume for ``days`` days from ``first`` on.

    The forecast is the median volume of the bank's latest ``weeks`` days of the same weekday,
    which single spikes don't move; a weekday the bank never had takes the median over all
    weekdays. Only rows before ``first`` are read. ``daily`` has one row per bank and day.
    """
    latest = Window.partitionBy("bank_id", "weekday").orderBy(F.desc("transaction_date"))
    past = daily.where(F.col("transaction_date") < F.lit(first)).withColumn("weekday", F.weekday("transaction_date"))
    recent = past.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= weeks)
    weekdays = recent.groupBy("bank_id", "weekday").agg(F.collect_list("total_volume").alias("volumes"))
    banks = weekdays.groupBy("bank_id").agg(F.map_from_entries(F.collect_list(F.struct("weekday", "volumes"))).alias("of_weekday"))
    dates = F.explode(F.sequence(F.lit(first), F.lit(first + timedelta(days=days - 1)))).alias("transaction_date")
    everything = F.flatten(F.map_values("of_weekday"))
    own = F.try_element_at("of_weekday", F.weekday("transaction_date"))
    return banks.select("bank_id", "of_weekday", dates).select(
        "bank_id", "transaction_date", F.greatest(median(F.coalesce(own, everything)), F.lit(0)).cast("decimal(20,2)").alias("forecast_volume"))


def volume_forecast(daily: DataFrame, as_of: date, horizon: int = 28) -> DataFrame:
    """The forecast after ``as_of``, and a backtest: the same forecast for the days up to it."""
    newest = F.max_by("total_volume", F.struct("id", "total_volume")).alias("total_volume")
    volumes = daily.groupBy("bank_id", "transaction_date").agg(newest)
    starts = {"backtest": as_of - timedelta(days=horizon - 1), "forecast": as_of + timedelta(days=1)}
    backtest, ahead = (forecast(volumes, first, horizon).withColumn("period", F.lit(period)) for period, first in starts.items())
    actual = volumes.withColumnRenamed("total_volume", "actual_volume")
    return backtest.unionByName(ahead).join(actual, ["bank_id", "transaction_date"], "left").select(
        "bank_id", "transaction_date", "period", "forecast_volume", "actual_volume")
