"""Load the raw clickstream tables stored as Parquet in one folder.

The folder holds ``site_events``, ``category_tree`` and the two property
snapshot parts ``item_properties_part1`` / ``item_properties_part2``, one
Parquet dataset each.  The two parts are one log cut in two, so they are read
as a single bag of rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickmart.schemas import CATEGORY_TREE_SCHEMA, EVENTS_SCHEMA, ITEM_PROPERTIES_SCHEMA

EVENTS_TABLE = "site_events"
CATEGORY_TREE_TABLE = "category_tree"
PROPERTY_PART_TABLES = ("item_properties_part1", "item_properties_part2")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder by name."""
    return spark.read.parquet(table_path(folder, name))


def _read_raw(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    # Select the contract columns by name so extra columns never leak in
    # and the scan reads only what the contract needs.
    return read_table(spark, folder, name).select(*[f.name for f in schema.fields])


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return _read_raw(spark, folder, EVENTS_TABLE, EVENTS_SCHEMA)


def read_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    return _read_raw(spark, folder, CATEGORY_TREE_TABLE, CATEGORY_TREE_SCHEMA)


def read_item_property_part(spark: SparkSession, folder: str, part: str) -> DataFrame:
    return _read_raw(spark, folder, part, ITEM_PROPERTIES_SCHEMA)


def read_item_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Both property parts as one bag: repeats and rows present in both stay."""
    paths = [table_path(folder, p) for p in PROPERTY_PART_TABLES]
    # One multi-path scan rather than a union of two scans.
    return spark.read.parquet(*paths).select(*[f.name for f in ITEM_PROPERTIES_SCHEMA.fields])


@dataclass(frozen=True)
class RawTables:
    """The three raw datasets the warehouse is built from."""

    events: DataFrame
    category_tree: DataFrame
    item_properties: DataFrame


def load_raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(
        events=read_events(spark, folder),
        category_tree=read_category_tree(spark, folder),
        item_properties=read_item_properties(spark, folder),
    )
