"""Calendar attributes of dates: the dashboard's Monday-first ISO calendar and the
reports' Sunday-first calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_name(d: Column) -> Column:
    """English full month name ('March'); Spark's monthname abbreviates."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """English full weekday name ('Wednesday')."""
    return F.date_format(d, "EEEE")


def monday_day_of_week(d: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def sunday_day_of_week(d: Column) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(d).cast("int")


def sunday_week_number(d: Column) -> Column:
    """Week of the year starting on Sundays; 0 before the year's first Sunday."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def iso_week_number(d: Column) -> Column:
    """ISO 8601 week, 1 to 53."""
    return F.weekofyear(d).cast("int")


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def quarter_label(d: Column) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def monday_calendar(d: Column) -> list[Column]:
    """The dashboard calendar columns of a date, in dataset order."""
    return [
        monday_day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        quarter_label(d).alias("quarter"),
        F.year(d).cast("int").alias("year"),
        iso_week_number(d).alias("week_number"),
        is_weekend(d).alias("is_weekend"),
    ]
