"""The warehouse's model graph, composed lazily from the raw tables.

::

    events          -> stage_events -> sessionize_events -> event_facts, session_facts
    item_properties -> stage_item_properties -> latest_item_properties -> item_attributes -+
                       stage_events, stage_item_properties -> item_universe ---------------+-> item_dimension
    category_tree   -> stage_category_tree -> category_hierarchy -> category_dimension
    date range      -> date_dimension

Each attribute is built on first use and returns a lazy DataFrame, so a
report that needs only the session fact never plans the item models.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import calendar, categories, items, sessions, staging
from clickmart.plans.enrich import described_items, events_enriched
from clickmart.sources.tables import RawTables, load_raw

CALENDAR_START = "2015-01-01"
CALENDAR_END = "2016-01-01"


class Models:
    """All warehouse models over one set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        gap_seconds: int = sessions.DEFAULT_GAP_SECONDS,
        calendar_start: str = CALENDAR_START,
        calendar_end: str = CALENDAR_END,
    ):
        self.spark = spark
        self.raw = raw
        self.gap_seconds = gap_seconds
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> Models:
        return cls(spark, load_raw(spark, folder), **kwargs)

    # staging
    @cached_property
    def stage_events(self) -> DataFrame:
        return staging.stage_events(self.raw.events)

    @cached_property
    def stage_category_tree(self) -> DataFrame:
        return staging.stage_category_tree(self.raw.category_tree)

    @cached_property
    def stage_item_properties(self) -> DataFrame:
        return staging.stage_item_properties(self.raw.item_properties)

    @cached_property
    def daily_events(self) -> DataFrame:
        """Staged events with their day: the rows of the event fact, for reports that need nothing of the session."""
        return self.stage_events.withColumn("event_date", F.date_trunc("day", "event_timestamp"))

    # intermediate
    @cached_property
    def numbered_events(self) -> DataFrame:
        """The sessionized events together with the session's number within the visitor."""
        return sessions.sessionize(self.stage_events, self.gap_seconds)

    @cached_property
    def sessionize_events(self) -> DataFrame:
        return self.numbered_events.select(*sessions.SESSIONIZED_COLUMNS)

    @cached_property
    def latest_item_properties(self) -> DataFrame:
        return items.latest_item_properties(self.stage_item_properties)

    @cached_property
    def category_hierarchy(self) -> DataFrame:
        return categories.category_hierarchy(self.spark, self.stage_category_tree)

    @cached_property
    def item_attributes(self) -> DataFrame:
        return items.item_attributes(self.latest_item_properties)

    @cached_property
    def item_universe(self) -> DataFrame:
        return items.item_universe(self.stage_events, self.stage_item_properties)

    # marts
    @cached_property
    def event_facts(self) -> DataFrame:
        return sessions.event_facts(self.sessionize_events)

    @cached_property
    def session_facts(self) -> DataFrame:
        return sessions.session_facts(self.numbered_events)

    @cached_property
    def item_dimension(self) -> DataFrame:
        return items.item_dimension(self.item_universe, self.item_attributes)

    @cached_property
    def category_dimension(self) -> DataFrame:
        return categories.category_dimension(self.category_hierarchy)

    @cached_property
    def date_dimension(self) -> DataFrame:
        return calendar.date_dimension(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def described_items(self) -> DataFrame:
        return described_items(self.item_dimension, self.category_dimension)

    @cached_property
    def events_enriched(self) -> DataFrame:
        return events_enriched(self.numbered_events, self.described_items)
