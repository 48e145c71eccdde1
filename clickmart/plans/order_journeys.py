"""Every order, and the visitor's way to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.time import whole_seconds_between
from clickmart.operators.sessions import sessionize
from clickmart.plans.model_jobs import models
from clickmart.schemas import ADD_TO_CART, TRANSACTION, VIEW


def with_next_order(events: DataFrame, order_times: DataFrame) -> DataFrame:
    """The events that an order of the same visitor follows, with the time of the first such order as ``ordered_at``.

    An order at the very time of an event counts as following.  Each hour of a
    visitor is searched by itself; one row per hour tells where to go on if the
    hour has no later order, so a busy visitor is never one task's work.
    """
    hour = F.date_trunc("hour", "event_timestamp")
    marks = order_times.withColumn("event_timestamp", F.col("ordered_at"))
    rows = events.withColumn("is_event", F.lit(True)).unionByName(marks, allowMissingColumns=True).withColumn("hour", hour)
    onward = Window.partitionBy("visitor_id", "hour").orderBy(F.desc("event_timestamp")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hours = rows.groupBy("visitor_id", "hour").agg(F.min("ordered_at").alias("first"))
    later = Window.partitionBy("visitor_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("visitor_id", "hour", F.min("first").over(later).alias("later"))
    found = rows.withColumn("ordered_at", F.min("ordered_at").over(onward)).join(hours, ["visitor_id", "hour"])
    found = found.where("is_event").withColumn("ordered_at", F.coalesce("ordered_at", "later"))
    return found.where("ordered_at is not null").select(*events.columns, "ordered_at")


def journeys(staged_events: DataFrame) -> DataFrame:
    """One row per order: when it was placed, and what its visitor did since the order before.

    Transactions of a visitor with the same id are one order; those without an
    id are one order per instant.  Orders at the same instant share a journey.
    Only visitors with orders are put into sessions.
    """
    is_order = F.col("event_type") == TRANSACTION
    no_id_at = F.when(F.col("transaction_id").isNull(), F.col("event_timestamp")).alias("no_id_at")
    orders = staged_events.where(is_order).groupBy("visitor_id", "transaction_id", no_id_at).agg(
        F.min("event_timestamp").alias("ordered_at"), F.count_distinct("item_id").alias("ordered_item_count")
    )
    first_orders = orders.groupBy("visitor_id").agg(F.min("ordered_at").alias("first_ordered_at"))

    buyers = staged_events.where(is_order).select("visitor_id").distinct()
    steps = sessionize(staged_events.join(buyers, "visitor_id", "left_semi")).where(~F.coalesce(is_order, F.lit(False)))
    steps = steps.select("visitor_id", "session_number", "item_id", "event_timestamp", "event_type")
    is_view = F.col("event_type") == VIEW
    ways = with_next_order(steps, orders.select("visitor_id", "ordered_at").distinct()).groupBy("visitor_id", "ordered_at").agg(
        F.min("event_timestamp").alias("journey_started_at"),
        F.count_distinct("session_number").alias("session_count"),
        F.count_if(is_view).alias("view_count"),
        F.count_if(F.col("event_type") == ADD_TO_CART).alias("add_to_cart_count"),
        F.count_distinct(F.when(is_view, F.col("item_id"))).alias("viewed_item_count"),
    )
    counts = ("session_count", "view_count", "add_to_cart_count", "viewed_item_count")
    return orders.join(first_orders, "visitor_id").join(ways, ["visitor_id", "ordered_at"], "left").select(
        "visitor_id",
        "transaction_id",
        "ordered_at",
        "ordered_item_count",
        (F.col("ordered_at") > F.col("first_ordered_at")).alias("is_repeat_order"),
        "journey_started_at",
        whole_seconds_between(F.col("journey_started_at"), F.col("ordered_at")).cast("bigint").alias("seconds_to_order"),
        *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in counts],
    )


def order_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """How long the visitor took to each order, over how many sessions, views and cart additions."""
    return journeys(models(spark, folder).stage_events)
