"""Jobs that validate raw inputs, rebuild and audit the warehouse, and upsert item properties.

Each takes a session and the folder of raw Parquet tables; the published
relations go to the session catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import configure, materialized
from clickmart.plans import warehouse as W
from clickmart.plans.incremental import initial_load, upsert_latest
from clickmart.plans.repair import repaired_events
from clickmart.schemas import EVENTS_SCHEMA
from clickmart.sources import ingest
from clickmart.sources.publish import publish_table
from clickmart.sources.tables import (
    CATEGORY_TREE_TABLE,
    EVENTS_TABLE,
    PROPERTY_PART_TABLES,
    load_raw,
    read_events,
    read_item_property_part,
    read_table,
)

REPAIRED_TABLE = f"{W.WAREHOUSE_NAMESPACE}.repaired_events"
QUARANTINE_TABLE = f"{W.WAREHOUSE_NAMESPACE}.quarantined_events"
INCREMENTAL_TABLE = f"{W.WAREHOUSE_NAMESPACE}.latest_item_properties_incremental"


def validate_raw_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw dataset and required column: is it missing, how many nulls it holds."""
    configure(spark)
    parts = [read_table(spark, folder, part) for part in PROPERTY_PART_TABLES]
    # A column that either part lacks is missing from the log.
    in_all = [c for c in parts[0].columns if all(c in part.columns for part in parts)]
    return ingest.raw_contract_report(
        {
            "events": read_table(spark, folder, EVENTS_TABLE),
            "category_tree": read_table(spark, folder, CATEGORY_TREE_TABLE),
            "item_properties": reduce(DataFrame.unionByName, [part.select(*in_all) for part in parts]),
        }
    )


def repair_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Mend event types and merge repeated rows; clean and quarantined rows each go to a table of their own, too."""
    repaired = materialized(repaired_events(read_events(configure(spark), folder)), "repaired")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{W.WAREHOUSE_NAMESPACE}`")
    columns = EVENTS_SCHEMA.fieldNames()
    publish_table(repaired.where("not quarantined").select(*columns), REPAIRED_TABLE)
    publish_table(repaired.where("quarantined").select(*columns), QUARANTINE_TABLE)
    return repaired


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all relations from the raw tables, audit them, and report each
    relation's layer, materialization and rows.  The audit report is left in
    the session view ``warehouse_audit``."""
    raw = load_raw(configure(spark), folder)
    return W.build_warehouse(spark, raw, audit=True)


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse, then report every declared check's failure count."""
    W.build_warehouse(spark, load_raw(configure(spark), folder)).collect()
    return W.audit_warehouse(W.published_relations(spark))


def upsert_latest_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest properties from the first snapshot part, then merge the second part in."""
    configure(spark)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{W.WAREHOUSE_NAMESPACE}`")
    initial_load(spark, read_item_property_part(spark, folder, "item_properties_part1"), INCREMENTAL_TABLE)
    return upsert_latest(spark, read_item_property_part(spark, folder, "item_properties_part2"), INCREMENTAL_TABLE)
