"""Item models: latest property values, typed attributes and the item dimension.

Property snapshots are an entity-attribute-value log.  The newest snapshot of
each (item, property) wins; among snapshots at the same instant a null value
beats any text, and otherwise the greatest text (binary, i.e. code point
order: ``'9'`` beats ``'10'``) wins.

"Newest per key" is expressed as one ``max`` over a struct ordering key
rather than a ranking window.  The aggregate combines partially before the
shuffle, so an item with a very long history never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.schemas import AVAILABLE_PROPERTY, CATEGORY_PROPERTY

LATEST_PROPERTY_NAMES = (CATEGORY_PROPERTY, AVAILABLE_PROPERTY)


def latest_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """One whole row per key: the one the snapshot order ranks first.

    Every non-key column is carried in the aggregate so the winning row is
    returned intact, never recombined from several rows.
    """
    others = [c for c in df.columns if c not in keys and c not in (time_col, value_col)]
    winner = F.max(
        F.struct(
            F.col(time_col).alias("t"),
            F.col(value_col).isNull().alias("n"),
            F.col(value_col).alias("v"),
            *[F.col(c).alias(c) for c in others],
        )
    ).alias("_w")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(
        *[F.col(c) for c in df.columns if c in keys],
        F.col("_w.t").alias(time_col),
        F.col("_w.v").alias(value_col),
        *[F.col(f"_w.{c}").alias(c) for c in others],
    ).select(*df.columns)


def latest_item_properties(
    staged_properties: DataFrame, names: Sequence[str] = LATEST_PROPERTY_NAMES
) -> DataFrame:
    """Newest snapshot per (item, property) for the named properties only.

    Names match exactly: ``'Available'`` or ``'categoryid '`` are other
    properties.  The filter reaches the Parquet scan.
    """
    props = staged_properties.filter(F.col("property_name").isin(list(names))).select(
        "item_id", "property_name", "property_value", "snapshot_timestamp"
    )
    latest = latest_rows(props, ["item_id", "property_name"], "snapshot_timestamp", "property_value")
    return latest.select(
        "item_id",
        "property_name",
        "property_value",
        F.col("snapshot_timestamp").alias("property_updated_at"),
    )


def item_attributes(latest: DataFrame) -> DataFrame:
    """Pivot the latest rows into a typed category, an availability flag and their times.

    ``category_id`` is the category value as a long; ``is_available`` is the
    availability value as an int compared with 1.  Under ANSI casting a
    value that is not an integer fails the job instead of turning into null.
    An update time is set whenever the row exists, even with a null value.
    """

    def pick(name: str, col: str) -> Column:
        return F.max(F.when(F.col("property_name") == F.lit(name), F.col(col)))

    pivoted = latest.groupBy("item_id").agg(
        pick(CATEGORY_PROPERTY, "property_value").alias("_category"),
        pick(AVAILABLE_PROPERTY, "property_value").alias("_available"),
        pick(CATEGORY_PROPERTY, "property_updated_at").alias("category_updated_at"),
        pick(AVAILABLE_PROPERTY, "property_updated_at").alias("available_updated_at"),
    )
    return pivoted.select(
        "item_id",
        F.col("_category").cast("bigint").alias("category_id"),
        (F.col("_available").cast("int") == F.lit(1)).alias("is_available"),
        "category_updated_at",
        "available_updated_at",
    )


def item_universe(staged_events: DataFrame, staged_properties: DataFrame) -> DataFrame:
    """Distinct union of the items named by any event or any property snapshot.

    All property rows count, not only the ones the dimension keeps; a null
    item in an event adds one null row.  Each side is de-duplicated before the
    union (partial aggregation), then once more after it.
    """
    from_events = staged_events.select("item_id").distinct()
    from_properties = staged_properties.select("item_id").distinct()
    return from_events.union(from_properties).distinct()


def item_dimension(universe: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every known item with its latest attributes; items without snapshots keep nulls."""
    return universe.join(attributes, "item_id", "left").select(
        "item_id", "category_id", "is_available", "category_updated_at", "available_updated_at"
    )


def property_history(snapshots: DataFrame) -> DataFrame:
    """Which value every property of every item had from when to when.

    Of several values at one time, null comes first and then the greatest text.
    Each unbroken run of equal values is one row; the last one has no end.
    """
    key = ["item_id", "property_name"]
    value = F.max(F.struct(F.col("property_value").isNull().alias("is_null"), "property_value")).alias("value")
    states = snapshots.groupBy(*key, "snapshot_timestamp").agg(value)
    in_time = Window.partitionBy(*key).orderBy("snapshot_timestamp")
    before = F.lag("value").over(in_time)
    states = states.withColumn("is_new", before.isNull() | ~before.eqNullSafe(F.col("value")))
    runs = states.withColumn("run", F.sum(F.col("is_new").cast("long")).over(in_time)).groupBy(*key, "run").agg(
        F.any_value("value").alias("value"), F.min("snapshot_timestamp").alias("valid_from"), F.count(F.lit(1)).alias("snapshot_count")
    )
    until = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("run"))
    return runs.select(*key, F.col("value.property_value").alias("property_value"), "valid_from", until.alias("valid_to"), "snapshot_count")
