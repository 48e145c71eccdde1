"""Null-safe arithmetic, histogram buckets and great-circle distances.

Each builder returns a Column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Earth radius in miles used for distances, and miles to kilometres.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(columns: Sequence[Column | str]) -> Column:
    """Sum with null read as 0; all nulls give 0."""
    if not columns:
        raise ValueError("safe_add needs at least one column")
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in columns])


def safe_subtract(columns: Sequence[Column | str]) -> Column:
    """First column minus the rest, with null read as 0."""
    if len(columns) < 2:
        raise ValueError("safe_subtract needs at least two columns")
    return reduce(lambda a, b: a - b, [F.coalesce(_col(c), F.lit(0)) for c in columns])


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """True division in double precision; null when the denominator is 0 or either side is null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def width_bucket(value: Column | str, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket of ``value``: 0 below ``min_value``, ``num_buckets + 1``
    at or above ``max_value``, otherwise 1..num_buckets."""
    return F.width_bucket(
        _col(value).cast("double"),
        F.lit(min_value).cast("double") if not isinstance(min_value, Column) else min_value,
        F.lit(max_value).cast("double") if not isinstance(max_value, Column) else max_value,
        F.lit(num_buckets) if not isinstance(num_buckets, Column) else num_buckets,
    )


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles or km."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def add_width_bucket(df: DataFrame, column: str, min_value, max_value, num_buckets, out: str) -> DataFrame:
    return df.withColumn(out, width_bucket(column, min_value, max_value, num_buckets))
