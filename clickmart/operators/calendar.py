"""Generated relations: number series, date spines and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive, as a distributed range."""
    if upper_bound is None or int(upper_bound) <= 0:
        raise ValueError("generate_series needs an upper bound of at least 1")
    return spark.range(1, int(upper_bound) + 1).select(F.col("id").alias("generated_number"))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _part_boundaries_crossed(datepart: str, start: dt.datetime, end: dt.datetime) -> int:
    """How many ``datepart`` boundaries lie between start and end (end excluded)."""
    if datepart == "year":
        return end.year - start.year
    if datepart == "quarter":
        return (end.year - start.year) * 4 + (end.month - 1) // 3 - (start.month - 1) // 3
    if datepart == "month":
        return (end.year - start.year) * 12 + end.month - start.month
    if datepart == "week":
        s = start.date() - dt.timedelta(days=start.weekday())
        e = end.date() - dt.timedelta(days=end.weekday())
        return (e - s).days // 7
    if datepart == "day":
        return (end.date() - start.date()).days
    seconds = {"hour": 3600, "minute": 60, "second": 1}[datepart]
    trunc_s = int(start.timestamp()) // seconds
    trunc_e = int(end.timestamp()) // seconds
    return trunc_e - trunc_s


def date_spine(spark: SparkSession, datepart: str, start, end) -> DataFrame:
    """Column ``date_<datepart>``: ``start`` plus i parts, end excluded.

    The number of steps is the count of part boundaries between the two
    bounds, as warehouses count them (2018-01-31 to 2018-02-01 is one month),
    not the number of whole parts.  Day and coarser parts give dates, finer
    parts give timestamps.
    """
    datepart = datepart.lower()
    if datepart not in _PARTS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    s, e = _as_datetime(start), _as_datetime(end)
    n = max(_part_boundaries_crossed(datepart, s, e), 0)
    ids = spark.range(n)
    if datepart in ("day", "week", "month", "quarter", "year"):
        base = F.lit(_as_date(start))
        step = {"day": 1, "week": 7}.get(datepart)
        if step is not None:
            value = F.date_add(base, (F.col("id") * step).cast("int"))
        else:
            months = {"month": 1, "quarter": 3, "year": 12}[datepart]
            value = F.add_months(base, (F.col("id") * months).cast("int"))
    else:
        value = F.timestamp_add(datepart.upper(), F.col("id"), F.lit(s.isoformat(sep=" ")).cast("timestamp"))
    return ids.select(value.alias(f"date_{datepart}"))


def date_dimension(spark: SparkSession, start="2015-01-01", end="2016-01-01") -> DataFrame:
    """Calendar table, one row per day from ``start`` up to but excluding ``end``.

    Monday is day 1; week numbers are ISO weeks while ``year`` is the
    calendar year; names are spelled out in English.
    """
    d = F.col("date")
    days = date_spine(spark, "day", start, end).select(F.col("date_day").alias("date"))
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"),
        d,
        (F.weekday(d) + 1).cast("int").alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.trunc(d, "week").alias("week_start_date"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.year(d).cast("int").alias("year"),
        F.trunc(d, "year").alias("year_start_date"),
    )
