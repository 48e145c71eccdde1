"""Repair of the raw event log before a build."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.schemas import EVENTS_SCHEMA, FUNNEL_EVENT_TYPES


def repaired_events(events: DataFrame) -> DataFrame:
    """The raw events with mended types, each row once.

    White space around an event type and the case of A to Z don't count; what
    then isn't one of the known types stays as it was.  Rows that agree in all
    columns become one, and raw_row_count says how many they were.  Rows of an
    unknown type or without an item are marked as quarantined.  Repairing the
    result again changes nothing.
    """
    bare = F.regexp_replace("event", r"(?U)^\s+|\s+$", "")
    known = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    is_known = known.isin(*FUNNEL_EVENT_TYPES)
    mended = events.withColumn("event", F.when(is_known, known).otherwise(F.col("event")))
    columns = EVENTS_SCHEMA.fieldNames()
    merged = mended.groupBy(*columns).agg(F.count(F.lit(1)).alias("raw_row_count"))
    usable = F.col("event").isin(*FUNNEL_EVENT_TYPES) & F.col("itemid").isNotNull()
    return merged.withColumn("quarantined", ~F.coalesce(usable, F.lit(False)))
