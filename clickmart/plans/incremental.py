"""Keep the latest category and availability per item current by merging new snapshots.

The stored table holds one row per (item, property) with the winning
snapshot.  Merging an increment re-applies the latest-snapshot rule to the
stored rows plus the new snapshots, so the result equals the rule applied to
the whole history, and merging the same increment twice changes nothing
(the rule is a maximum, which is idempotent).

The merged result is written as a new version of the whole table, which
then replaces the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import configure
from clickmart.operators.items import LATEST_PROPERTY_NAMES, latest_item_properties
from clickmart.operators.staging import stage_item_properties
from clickmart.sources.publish import publish_table


def _as_snapshots(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("property_updated_at").alias("snapshot_timestamp"), "item_id", "property_name", "property_value"
    )


def merge_latest(existing: DataFrame, raw_increment: DataFrame) -> DataFrame:
    """Stored latest rows merged with raw property snapshots, under the same rule."""
    staged = stage_item_properties(raw_increment).filter(F.col("property_name").isin(list(LATEST_PROPERTY_NAMES)))
    combined = _as_snapshots(existing).unionByName(staged.select(*_as_snapshots(existing).columns))
    return latest_item_properties(combined)


def initial_load(spark: SparkSession, raw_properties: DataFrame, table: str) -> None:
    """Replace ``table`` with the latest rows of ``raw_properties``."""
    configure(spark)
    publish_table(latest_item_properties(stage_item_properties(raw_properties)), table)


def upsert_latest(spark: SparkSession, raw_increment: DataFrame, table: str) -> DataFrame:
    """Merge ``raw_increment`` into ``table`` (keyed by item and property) and return the table."""
    configure(spark)
    publish_table(merge_latest(spark.table(table), raw_increment), table)
    return spark.table(table)
