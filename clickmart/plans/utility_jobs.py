"""Jobs built on the reusable reshaping and column operators.

Row keys, null-safe arithmetic on session measures, histograms, distances,
URL parts of the page log, unions by column name, column selection, pivots
and unpivots, and a property-log profile.  SQL constants state the same
results over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import numeric as N
from clickmart.functions import urls as U
from clickmart.functions.keys import surrogate_key_column
from clickmart.operators import reshape as R
from clickmart.operators.calendar import generate_series
from clickmart.operators.items import latest_rows
from clickmart.plans.model_jobs import models
from clickmart.sources.tables import EVENTS_TABLE, PROPERTY_PART_TABLES, read_table

# Session measures turned into name/value rows.
SESSION_MEASURES = (
    "session_duration_seconds",
    "event_count",
    "view_count",
    "add_to_cart_count",
    "transaction_count",
    "distinct_item_count",
)
#: Rows among which one task looks for repeats.
DISTINCT_ROWS_PER_TASK = 1_000_000

# -- reference SQL --------------------------------------------------------------------

EVENT_ROW_KEYS_SQL = """
SELECT md5(concat_ws('-', coalesce(CAST(timestamp AS VARCHAR), ''), coalesce(CAST(visitorid AS VARCHAR), ''),
                     coalesce(event, ''), coalesce(CAST(itemid AS VARCHAR), ''),
                     coalesce(CAST(transactionid AS VARCHAR), ''))) AS row_key, *
FROM site_events"""


CATEGORY_LINK_DISTANCE_SQL = """
WITH pts AS (
  SELECT categoryid, parentid,
         radians((categoryid % 180) - 90) AS la1, radians(((7 * categoryid) % 360) - 180) AS lo1,
         radians((parentid % 180) - 90) AS la2, radians(((7 * parentid) % 360) - 180) AS lo2
  FROM category_tree WHERE parentid IS NOT NULL
)
SELECT categoryid, parentid,
       2 * 3961 * asin(sqrt(pow(sin((la2 - la1) / 2), 2) + cos(la1) * cos(la2) * pow(sin((lo2 - lo1) / 2), 2))) AS distance_mi,
       2 * 3961 * asin(sqrt(pow(sin((la2 - la1) / 2), 2) + cos(la1) * cos(la2) * pow(sin((lo2 - lo1) / 2), 2))) * 1.60934 AS distance_km
FROM pts"""

PAGE_URL_HOSTS_SQL = """
SELECT split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1)
         AS url_host, count(*) AS page_count
FROM pages GROUP BY 1"""

PAGE_URL_PATHS_SQL = """
WITH t AS (SELECT page_id, replace(replace(url, 'http://', ''), 'https://', '') AS u FROM pages)
SELECT page_id,
       CASE WHEN u IS NULL THEN NULL
            WHEN strpos(u, '/') > 0 THEN split_part(substr(u, strpos(u, '/') + 1), '?', 1)
            WHEN strpos(u, '?') > 0 THEN ''
            ELSE u END AS url_path
FROM t"""

PAGE_URL_PARAMETERS_SQL = """
SELECT page_id,
       CASE WHEN strpos(url, 'page=') > 0 THEN nullif(split_part(substr(url, strpos(url, 'page=') + 5), '&', 1), '') END AS page_param,
       CASE WHEN strpos(url, 'ref=') > 0 THEN nullif(split_part(substr(url, strpos(url, 'ref=') + 4), '&', 1), '') END AS ref_param
FROM pages"""

NUMBER_SERIES_SQL = """
SELECT generate_series AS generated_number
FROM generate_series(1, (SELECT count(*) FROM category_tree))"""


BLANK_PROPERTY_VALUES_TO_NULL_SQL = """
SELECT timestamp, itemid, nullif(property, '') AS property, nullif(value, '') AS value
FROM (SELECT * FROM item_properties_part1 UNION ALL SELECT * FROM item_properties_part2)"""

LATEST_VALUE_EVERY_PROPERTY_SQL = """
SELECT timestamp, itemid, property, value FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid, property
                               ORDER BY timestamp DESC, value DESC NULLS FIRST) AS rk
  FROM (SELECT * FROM item_properties_part1 UNION ALL SELECT * FROM item_properties_part2)
) WHERE rk = 1"""


PROPERTY_NAME_PROFILE_SQL = """
SELECT property, count(*) AS row_count, count(DISTINCT itemid) AS item_count,
       count(DISTINCT value) AS distinct_value_count,
       count(*) FILTER (WHERE value IS NULL) AS null_value_count,
       count(*) FILTER (WHERE value = '') AS empty_value_count,
       make_timestamp(min(timestamp) * 1000) AS first_seen, make_timestamp(max(timestamp) * 1000) AS last_seen
FROM (SELECT * FROM item_properties_part1 UNION ALL SELECT * FROM item_properties_part2)
GROUP BY 1"""

ITEM_ACTIVITY_UNION_SQL = """
SELECT 'site_events' AS _source_relation, timestamp, visitorid, event, itemid, transactionid,
       NULL::VARCHAR AS property, NULL::VARCHAR AS value FROM site_events
UNION ALL
SELECT 'item_properties_part1', timestamp, NULL, NULL, itemid, NULL, property, value FROM item_properties_part1
UNION ALL
SELECT 'item_properties_part2', timestamp, NULL, NULL, itemid, NULL, property, value FROM item_properties_part2"""


# -- jobs -------------------------------------------------------------------------------


def event_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw event row with an MD5 key of all five columns; equal rows share a key."""
    raw = models(spark, folder).raw.events
    cols = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
    return raw.select(surrogate_key_column(cols, nulls_as_empty=True).alias("row_key"), *cols)


def session_first_step_seconds_total(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds to first view, cart addition and transaction added up, missing steps as 0."""
    facts = models(spark, folder).session_facts
    total = N.safe_add(["seconds_to_first_view", "seconds_to_first_add_to_cart", "seconds_to_first_transaction"])
    return facts.select("session_id", total.cast("int").alias("first_step_seconds_total"))


def session_other_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Events per session that are neither views, cart additions nor transactions."""
    facts = models(spark, folder).session_facts
    other = N.safe_subtract(["event_count", "view_count", "add_to_cart_count", "transaction_count"])
    return facts.select("session_id", other.cast("bigint").alias("other_event_count"))


def session_views_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Views divided by distinct items per session; null where no item was touched."""
    facts = models(spark, folder).session_facts
    return facts.select("session_id", N.safe_divide("view_count", "distinct_item_count").alias("views_per_item"))


def session_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and converted sessions in six 5-minute duration buckets plus overflow."""
    facts = models(spark, folder).session_facts
    bucketed = N.add_width_bucket(facts, "session_duration_seconds", 0, 1800, 6, "bucket")
    return bucketed.groupBy(F.col("bucket").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("session_count"), F.count_if("has_transaction").alias("converted_sessions")
    )


def _stand_in_point(id_col: str) -> tuple:
    # Stand-in coordinates derived from an id: latitude (x mod 180) - 90,
    # longitude (7x mod 360) - 180, in degrees.
    x = F.col(id_col)
    return (F.pmod(x, F.lit(180)) - 90).cast("double"), (F.pmod(x * 7, F.lit(360)) - 180).cast("double")


def category_link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance from each category to its parent on id-derived stand-in points."""
    tree = models(spark, folder).raw.category_tree.filter(F.col("parentid").isNotNull())
    la1, lo1 = _stand_in_point("categoryid")
    la2, lo2 = _stand_in_point("parentid")
    return tree.select(
        "categoryid",
        "parentid",
        N.haversine_distance(la1, lo1, la2, lo2, "mi").alias("distance_mi"),
        N.haversine_distance(la1, lo1, la2, lo2, "km").alias("distance_km"),
    )


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pages").select("page_id", "url")


def page_url_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per URL host (port kept, case kept)."""
    pages = U.add_url_host(_pages(spark, folder), "url", "url_host")
    return pages.groupBy("url_host").agg(F.count(F.lit(1)).alias("page_count"))


def page_url_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The path part of every page URL."""
    return U.add_url_path(_pages(spark, folder), "url", "url_path").select("page_id", "url_path")


def page_url_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """The ``page`` and ``ref`` query parameters of every page URL."""
    pages = _pages(spark, folder)
    pages = U.add_url_parameter(pages, "url", "page", "page_param")
    pages = U.add_url_parameter(pages, "url", "ref", "ref_param")
    return pages.select("page_id", "page_param", "ref_param")


def number_series(spark: SparkSession, folder: str) -> DataFrame:
    """Whole numbers from 1 to the number of categories."""
    n = models(spark, folder).raw.category_tree.count()
    return generate_series(spark, n)


def session_export_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The session fact without its bounds (matched case-insensitively), prefixed ``s_``."""
    facts = models(spark, folder).session_facts
    return R.select_star(facts, exclude=["SESSION_STARTED_AT", "Session_Ended_At"], prefix="s_")


def blank_property_values_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The property log with exactly-empty strings turned into nulls."""
    return R.blank_to_null(models(spark, folder).raw.item_properties)


def latest_value_every_property(spark: SparkSession, folder: str) -> DataFrame:
    """One whole current row per item and property name, for every property."""
    raw = models(spark, folder).raw.item_properties
    return latest_rows(raw, ["itemid", "property"], "timestamp", "value")


def unpivot_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's six numeric measures as name/value text rows."""
    facts = models(spark, folder).session_facts.select("session_id", *SESSION_MEASURES)
    return R.unpivot(facts, "string", exclude=["session_id"])


def property_name_profile(spark: SparkSession, folder: str, per_task: int = DISTINCT_ROWS_PER_TASK) -> DataFrame:
    """Rows, items, distinct values, nulls, empties and time span per property name.

    Nearly every row has another item or value, and a task that looks for
    repeats holds all of them.  So the rows are dealt out first, to more tasks
    the more there are.
    """
    raw = models(spark, folder).raw.item_properties
    n_tasks = raw.count() // per_task + 1

    def distinct(column: str, name: str) -> DataFrame:
        rows = raw.select("property", column).repartition(n_tasks, "property", column).distinct()
        return rows.groupBy("property").agg(F.count(column).alias(name))

    sums = raw.groupBy("property").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_value_count"),
        F.count_if(F.col("value") == "").alias("empty_value_count"),
        F.timestamp_millis(F.min("timestamp")).alias("first_seen"),
        F.timestamp_millis(F.max("timestamp")).alias("last_seen"),
    )
    parts = [sums, distinct("itemid", "item_count"), distinct("value", "distinct_value_count")]
    columns = ("row_count", "item_count", "distinct_value_count", "null_value_count", "empty_value_count", "first_seen", "last_seen")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)  # one row of each part per property, also for null
    return stacked.groupBy("property").agg(*[F.max(name).alias(name) for name in columns])


def item_activity_union(spark: SparkSession, folder: str) -> DataFrame:
    """Events and both property parts stacked by column name, absent columns null."""
    relations = [(EVENTS_TABLE, read_table(spark, folder, EVENTS_TABLE))] + [
        (p, read_table(spark, folder, p)) for p in PROPERTY_PART_TABLES
    ]
    return R.union_relations(relations, source_column_name="_source_relation")
