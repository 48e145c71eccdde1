"""Events joined to their item's category and availability.

The join path is event -> item -> category, both many-to-one left joins, so
the row count equals the event fact's.

Scale: items are joined to their categories first, as there are far fewer of
them than events; the events are then shuffled once, for both dimensions.
Events without an item match nothing, so they are spread over all tasks
rather than sent to the one that holds the null key.  A very popular item is
split by adaptive execution.  No side is broadcast by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.keys import surrogate_key_column
from clickmart.operators.sessions import event_facts
from clickmart.plans.dimensions import left_join_many
from clickmart.schemas import CATEGORY_PROPERTY

CATEGORY_DETAILS = ("root_category_id", "category_depth", "category_path", "category_label", "root_category_label")

#: Time span of one item that a single task sorts when looking up past categories.
HISTORY_SLOT_SECONDS = 3600


def described_items(item_dimension: DataFrame, category_dimension: DataFrame) -> DataFrame:
    """Every item with its latest category, that category's place in the tree, and availability."""
    items = item_dimension.select("item_id", "category_id", "is_available")
    return items.join(category_dimension.select("category_id", *CATEGORY_DETAILS), "category_id", "left")


def with_item_details(events: DataFrame, items: DataFrame) -> DataFrame:
    """Add the columns of ``items`` to rows that carry an ``item_id``; all rows stay."""
    return left_join_many(events, items, "item_id")


def events_enriched(numbered_events: DataFrame, items: DataFrame) -> DataFrame:
    """The event fact with the *latest* category and availability of each event's item.

    Keys are hashed after the join, so that only numbers are shuffled and sorted.
    """
    joined = with_item_details(numbered_events.drop("session_id"), items)
    session_id = surrogate_key_column([F.col("visitor_id"), F.col("session_number")])
    return event_facts(joined.withColumn("session_id", session_id), "category_id", "is_available", *CATEGORY_DETAILS)


def events_with_past_category(facts: DataFrame, snapshots: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The event fact with the category that each event's item had at that time.

    The newest category snapshot at or before the event counts; of several at
    one instant, a null value comes first and then the greatest text.  Events
    without an item, or before its first snapshot, have no category.

    Events and snapshots of an item are put in order of time together.  The
    timeline of each item is cut into hours, so that a popular item is spread
    over many tasks, and the last snapshot of each hour is carried into the
    hours after it.
    """
    roots = hierarchy.select("category_id", "root_category_id")
    changes = (
        snapshots.where((F.col("property_name") == CATEGORY_PROPERTY) & F.col("item_id").isNotNull())
        .withColumn("category_id", F.col("property_value").cast("bigint"))
        .join(roots, "category_id", "left")
        .select(
            "item_id",
            F.col("snapshot_timestamp").alias("event_timestamp"),
            # The greatest struct is the snapshot that counts.
            F.struct(
                F.col("snapshot_timestamp").alias("at"),
                F.col("property_value").isNull().alias("is_null"),
                "property_value",
                "category_id",
                "root_category_id",
            ).alias("_snapshot"),
        )
    )
    events = facts.select("event_id", "visitor_id", "item_id", "event_timestamp", "event_type")
    rows = events.unionByName(changes, allowMissingColumns=True).withColumn(
        "_slot", F.floor(F.unix_seconds("event_timestamp") / F.lit(HISTORY_SLOT_SECONDS))
    )
    earlier_slots = Window.partitionBy("item_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.where("item_id is not null")
        .groupBy("item_id", "_slot")
        .agg(F.max("_snapshot").alias("_last"))
        .select("item_id", "_slot", F.max("_last").over(earlier_slots).alias("_carried"))
    )
    # Rows of the same instant see each other's snapshots.
    so_far = Window.partitionBy("item_id", "_slot").orderBy("event_timestamp")
    seen = rows.withColumn("_seen", F.max("_snapshot").over(so_far)).where("event_id is not null")
    valid = F.coalesce("_seen", "_carried")
    return seen.join(carried, ["item_id", "_slot"], "left").select(
        "event_id",
        "visitor_id",
        "item_id",
        "event_timestamp",
        "event_type",
        F.when(F.col("item_id").isNotNull(), valid["category_id"]).alias("category_id"),
        F.when(F.col("item_id").isNotNull(), valid["at"]).alias("category_snapshot_at"),
        F.when(F.col("item_id").isNotNull(), valid["root_category_id"]).alias("root_category_id"),
    )
