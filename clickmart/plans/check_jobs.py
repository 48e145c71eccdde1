"""Data-quality jobs over the raw tables and the models.

Each job returns the violations of one check (no rows means the data
passes) or, for the row-count comparisons, every group with its delta.  The
SQL constants state the same checks over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.keys import surrogate_key_column
from clickmart.operators import quality as Q
from clickmart.plans.model_jobs import STAGE_EVENTS_SQL, STAGE_ITEM_PROPERTIES_SQL, models
from clickmart.schemas import AVAILABLE_PROPERTY, FUNNEL_EVENT_TYPES

# Event types that must never occur: the unsupported removal action and the empty text.
FORBIDDEN_EVENT_TYPES = ("removefromcart", "")
# The day after the last logged event; recency is measured against it.
DATA_CUTOFF = "2015-09-18 00:00:00"

# Bucket widths that split one hot key over many tasks in the ordered checks.
SEQUENCE_BUCKET = 1 << 16
RANGE_BUCKET_SECONDS = 7 * 24 * 3600

# -- reference SQL ----------------------------------------------------------------------

NULL_ITEM_EVENTS_SQL = f"SELECT * FROM ({STAGE_EVENTS_SQL}) WHERE item_id IS NULL"

REPEATED_TRANSACTION_IDS_SQL = """
SELECT transactionid AS transaction_id, count(*) AS n_records FROM site_events
WHERE transactionid IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

REPEATED_RAW_EVENTS_SQL = """
SELECT timestamp, visitorid, event, itemid, transactionid, count(*) AS n_records
FROM site_events GROUP BY ALL HAVING count(*) > 1"""

ITEM_SET_EQUALITY_SQL = """
WITH a AS (SELECT DISTINCT itemid AS item_id FROM site_events WHERE itemid IS NOT NULL),
b AS (SELECT itemid AS item_id FROM item_properties_part1 UNION SELECT itemid FROM item_properties_part2)
SELECT item_id, 'a_minus_b' AS which_diff FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT item_id, 'b_minus_a' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""


EVENT_TYPE_ACCEPTED_VALUES_SQL = """
SELECT event AS event_type, count(*) AS n_records FROM site_events
WHERE event NOT IN ('view', 'addtocart', 'transaction') GROUP BY 1"""

FORBIDDEN_EVENT_TYPES_SQL = """
SELECT DISTINCT event AS event_type FROM site_events WHERE event IN ('removefromcart', '')"""

EMPTY_PROPERTY_VALUES_SQL = f"""
SELECT * FROM ({STAGE_ITEM_PROPERTIES_SQL}) WHERE trim(property_value, ' ') = ''"""

VISITORS_WITHOUT_ITEMS_SQL = """
SELECT visitorid AS visitor_id, count(*) AS event_count FROM site_events
GROUP BY 1 HAVING count(itemid) = 0"""

CONSTANT_AVAILABILITY_ITEMS_SQL = f"""
SELECT item_id, min(property_value) AS property_value FROM ({STAGE_ITEM_PROPERTIES_SQL})
WHERE property_name = 'available' GROUP BY 1 HAVING count(DISTINCT property_value) = 1"""

ITEM_FILL_SHARE_BY_TYPE_SQL = """
SELECT event AS event_type, CAST(count(itemid) AS DOUBLE) / count(*) AS not_null_proportion
FROM site_events GROUP BY 1
HAVING CAST(count(itemid) AS DOUBLE) / count(*) < 0.99 OR CAST(count(itemid) AS DOUBLE) / count(*) > 1"""

EVENT_TYPE_RECENCY_SQL = """
SELECT event AS event_type, max(make_timestamp(timestamp * 1000)) AS most_recent
FROM site_events GROUP BY 1
HAVING max(make_timestamp(timestamp * 1000)) IS NULL
    OR max(make_timestamp(timestamp * 1000)) < TIMESTAMP '2015-09-18 00:00:00' - INTERVAL 7 DAY"""


# -- jobs -----------------------------------------------------------------------------


def null_item_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events without an item: the violations of the item not-null check."""
    return Q.check_not_null(models(spark, folder).stage_events, "item_id")


def repeated_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on more than one raw event row, with their counts."""
    raw = models(spark, folder).raw.events.select(F.col("transactionid").alias("transaction_id"))
    return Q.check_unique(raw, "transaction_id")


def repeated_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event rows repeated in all five columns, with their counts."""
    raw = models(spark, folder).raw.events
    return Q.check_unique_combination(raw, ["timestamp", "visitorid", "event", "itemid", "transactionid"])


def item_set_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Items seen in events but never described by a snapshot, and the reverse."""
    m = models(spark, folder)
    a = m.raw.events.select(F.col("itemid").alias("item_id")).filter(F.col("item_id").isNotNull())
    b = m.raw.item_properties.select(F.col("itemid").alias("item_id"))
    return Q.check_equality(a, b)


def unreachable_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Raw categories the flattened hierarchy leaves out: orphans, cycles and descendants."""
    m = models(spark, folder)
    a = m.stage_category_tree.select("category_id")
    b = m.category_hierarchy.select("category_id")
    return Q.check_equality(a, b)


def visitor_cardinality_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors whose event count changed between the raw table and the event fact."""
    m = models(spark, folder)
    out = Q.check_cardinality_equality(m.raw.events, "visitorid", m.event_facts, "visitor_id")
    return out.select(F.col("value").alias("visitor_id"), "num_rows")


def daily_rowcount_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Daily row counts of staged events against the event fact."""
    m = models(spark, folder)
    a = m.stage_events.select(F.to_date("event_timestamp").alias("day"))
    b = m.event_facts.select(F.to_date("event_date").alias("day"))
    return Q.check_equal_rowcount(a, b, ["day"])


def sessions_fewer_than_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor, whether the session fact has fewer rows than the event fact."""
    m = models(spark, folder)
    return Q.check_fewer_rows_than(
        m.session_facts.select("visitor_id"), m.event_facts.select("visitor_id"), ["visitor_id"]
    )


def session_count_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose event count is not the sum of their funnel step counts."""
    facts = models(spark, folder).session_facts
    return Q.check_expression(
        facts, "event_count = view_count + add_to_cart_count + transaction_count"
    ).select("session_id", "visitor_id", "event_count", "view_count", "add_to_cart_count", "transaction_count")


def session_duration_range(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions lasting longer than a day."""
    facts = models(spark, folder).session_facts
    return Q.check_accepted_range(facts, "session_duration_seconds", 0, 86_400).select(
        "session_id", "visitor_id", "session_duration_seconds"
    )


def event_type_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Event types outside the funnel vocabulary, with their row counts."""
    return Q.check_accepted_values(models(spark, folder).stage_events, "event_type", FUNNEL_EVENT_TYPES)


def forbidden_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Forbidden event types that occur in the staged events."""
    return Q.check_not_accepted_values(
        models(spark, folder).stage_events, "event_type", FORBIDDEN_EVENT_TYPES
    )


def empty_property_values(spark: SparkSession, folder: str) -> DataFrame:
    """Property snapshots whose value is empty or only spaces."""
    return Q.check_not_empty_string(models(spark, folder).stage_item_properties, "property_value")


def visitors_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors none of whose events names an item, with their event counts."""
    out = Q.check_at_least_one(models(spark, folder).stage_events, "item_id", ["visitor_id"])
    return out.select("visitor_id", F.col("row_count").alias("event_count"))


def constant_availability_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose availability snapshots never changed value."""
    props = models(spark, folder).stage_item_properties
    out = Q.check_not_constant(
        props, "property_value", ["item_id"], where=F.col("property_name") == AVAILABLE_PROPERTY
    )
    return out.select("item_id", "property_value")


def item_fill_share_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Event types whose share of rows naming an item lies outside 99 to 100 percent."""
    return Q.check_not_null_proportion(
        models(spark, folder).stage_events, "item_id", 0.99, 1.0, ["event_type"]
    )


def event_type_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Event types whose newest event is over seven days older than the data cut-off."""
    return Q.check_recency(
        models(spark, folder).stage_events, "event_timestamp", "day", 7, group_by=["event_type"], as_of=DATA_CUTOFF
    )


def item_category_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose category is missing from the category dimension."""
    m = models(spark, folder)
    return Q.check_relationships(m.item_dimension, "category_id", m.category_dimension, "category_id").select(
        "item_id", "category_id"
    )


def visitor_session_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that overlap or touch the visitor's next session."""
    facts = models(spark, folder).session_facts.select(
        "visitor_id", "session_id", "session_started_at", "session_ended_at"
    )
    bucket = F.floor(F.unix_seconds("session_started_at") / F.lit(RANGE_BUCKET_SECONDS))
    return Q.check_exclusive_ranges(
        facts,
        "session_started_at",
        "session_ended_at",
        ["visitor_id"],
        gaps="required",
        zero_length_range_allowed=True,
        bucket=bucket,
        keys_filled=True,
    )


def session_sequence_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose sequence number is not the previous one plus one; only those get their session's text key."""
    session = ["visitor_id", "session_number"]
    rows = models(spark, folder).numbered_events.select(*session, "event_sequence_number")
    bucket = F.floor(F.col("event_sequence_number") / F.lit(SEQUENCE_BUCKET))
    out = Q.check_sequential_values(rows, "event_sequence_number", 1, group_by=session, bucket=bucket, keys_filled=True)
    return out.select(
        surrogate_key_column([F.col(c) for c in session]).alias("session_id"),
        "event_sequence_number",
        F.col("previous_event_sequence_number").alias("previous_sequence_number"),
    )
