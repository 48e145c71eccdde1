"""Staging models: rename raw columns and turn epoch milliseconds into instants.

Staging never filters or deduplicates; off-vocabulary event types, null
items and repeated rows all pass through so later checks can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.time import epoch_millis_to_timestamp


def stage_events(raw_events: DataFrame) -> DataFrame:
    return raw_events.select(
        epoch_millis_to_timestamp("timestamp").alias("event_timestamp"),
        F.col("visitorid").alias("visitor_id"),
        F.col("event").alias("event_type"),
        F.col("itemid").alias("item_id"),
        F.col("transactionid").alias("transaction_id"),
    )


def stage_category_tree(raw_tree: DataFrame) -> DataFrame:
    return raw_tree.select(
        F.col("categoryid").alias("category_id"),
        F.col("parentid").alias("parent_category_id"),
    )


def stage_item_properties(raw_properties: DataFrame) -> DataFrame:
    return raw_properties.select(
        epoch_millis_to_timestamp("timestamp").alias("snapshot_timestamp"),
        F.col("itemid").alias("item_id"),
        F.col("property").alias("property_name"),
        F.col("value").alias("property_value"),
    )
