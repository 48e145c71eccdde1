"""Jobs that publish each warehouse model from a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables and
returns the model as a lazy DataFrame.  The staging models are also stated as
plain SQL over the raw tables (DuckDB dialect), which the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import configure
from clickmart.operators.items import property_history
from clickmart.plans.models import Models

# -- reference SQL building blocks (DuckDB; raw tables as views by name) -----

STAGE_EVENTS_SQL = """
SELECT make_timestamp(timestamp * 1000) AS event_timestamp, visitorid AS visitor_id,
       event AS event_type, itemid AS item_id, transactionid AS transaction_id
FROM site_events
"""

STAGE_CATEGORY_TREE_SQL = """
SELECT categoryid AS category_id, parentid AS parent_category_id FROM category_tree
"""

STAGE_ITEM_PROPERTIES_SQL = """
SELECT make_timestamp(timestamp * 1000) AS snapshot_timestamp, itemid AS item_id,
       property AS property_name, value AS property_value
FROM (SELECT * FROM item_properties_part1 UNION ALL SELECT * FROM item_properties_part2)
"""


# -- jobs ---------------------------------------------------------------------


def models(spark: SparkSession, folder: str, **kwargs) -> Models:
    """The model graph over the raw tables in ``folder``, on a configured session."""
    return Models.from_folder(configure(spark), folder, **kwargs)


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events renamed, epoch milliseconds turned into UTC instants."""
    return models(spark, folder).stage_events


def stage_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Raw category tree renamed; orphans and cycles kept."""
    return models(spark, folder).stage_category_tree


def stage_item_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Both property parts as one renamed snapshot log with real timestamps."""
    return models(spark, folder).stage_item_properties


def sessionize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its session key, position in the session and time since the previous event."""
    return models(spark, folder).sessionize_events


def event_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The event fact: sessionized events keyed by session and position, with their day."""
    return models(spark, folder).event_facts


def session_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The session fact: one row per session with bounds, counts, flags and step timings."""
    return models(spark, folder).session_facts


def sessions_with_custom_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The session fact rebuilt with a 12-hour inactivity gap."""
    return models(spark, folder, gap_seconds=12 * 3600).session_facts


def latest_item_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Newest category and availability snapshot of every item."""
    return models(spark, folder).latest_item_properties


def item_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed latest category and availability per item, with update times."""
    return models(spark, folder).item_attributes


def item_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Every item named by an event or by any property snapshot."""
    return models(spark, folder).item_universe


def item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every known item with its latest attributes."""
    return models(spark, folder).item_dimension


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Reachable categories with root, depth and path."""
    return models(spark, folder).category_hierarchy


def category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The hierarchy with a root flag and display labels."""
    return models(spark, folder).category_dimension


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The 2015 calendar, one row per day."""
    return models(spark, folder).date_dimension


def events_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Event facts with the item's latest category, availability and category hierarchy."""
    return models(spark, folder).events_enriched


def item_property_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that every property of every item ever had, with the time in which it held."""
    return property_history(models(spark, folder).stage_item_properties)
