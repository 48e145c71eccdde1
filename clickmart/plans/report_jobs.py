"""Traffic, conversion and cart-abandonment reports built on the marts.

Every number comes from the metric layer (:mod:`clickmart.plans.metrics`),
so a rate means the same thing in every report.  Each job takes a session and
the folder of raw tables.  The SQL constants state the same reports over the
raw tables (DuckDB dialect) as independent references for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.operators.reshape import global_row_number, pivot
from clickmart.operators.sessions import session_facts as build_session_facts
from clickmart.operators.sessions import sessionize
from clickmart.plans import metrics as M
from clickmart.plans.enrich import events_with_past_category, with_item_details
from clickmart.plans.model_jobs import models
from clickmart.schemas import ADD_TO_CART, TRANSACTION, VIEW

# -- reference SQL ------------------------------------------------------------------


def _div(a: str, b: str) -> str:
    return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"


HOURLY_TRAFFIC_FILLED_SQL = """
WITH se AS (SELECT date_trunc('hour', make_timestamp(timestamp * 1000)) AS h, visitorid FROM site_events),
bounds AS (SELECT min(h) AS lo, max(h) AS hi FROM se),
spine AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS date_hour FROM bounds),
agg AS (SELECT h, count(*) AS n, count(DISTINCT visitorid) AS v FROM se GROUP BY 1)
SELECT date_hour, coalesce(n, 0) AS total_events, coalesce(v, 0) AS unique_event_visitors
FROM spine LEFT JOIN agg ON spine.date_hour = agg.h"""

DAILY_EVENT_TYPE_PIVOT_SQL = """
SELECT CAST(make_timestamp(timestamp * 1000) AS DATE) AS event_date,
       count(*) FILTER (WHERE event = 'view') AS n_view,
       count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
       count(*) FILTER (WHERE event = 'transaction') AS n_transaction
FROM site_events GROUP BY 1"""

ITEM_EVENT_COUNTS_SQL = """
SELECT itemid AS item_id, count(*) AS total_events,
       count(*) FILTER (WHERE event = 'view') AS n_view,
       count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
       count(*) FILTER (WHERE event = 'transaction') AS n_transaction,
       count(DISTINCT visitorid) AS unique_event_visitors
FROM site_events WHERE itemid IS NOT NULL GROUP BY 1"""

TOP_VIEWED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, item_id) AS INTEGER) AS rank, item_id, view_count
FROM (SELECT itemid AS item_id, count(*) AS view_count FROM site_events
      WHERE event = 'view' AND itemid IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 100"""

TOP_EVENT_TYPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, event) AS INTEGER) AS rank, event, row_count
FROM (SELECT event, count(*) AS row_count FROM site_events GROUP BY 1)"""


# -- jobs ---------------------------------------------------------------------------


def daily_session_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Every session metric per session start date: volume, conversion, cart abandonment."""
    m = models(spark, folder)
    return M.query_metrics({M.SESSIONS: m.session_facts}, M.SESSION_METRICS, ["session_date"])


def daily_event_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Events, distinct visitors and distinct items per event day."""
    m = models(spark, folder)
    facts = m.daily_events.withColumn("event_date", F.to_date("event_date"))
    return M.query_metrics({M.EVENTS: facts}, M.EVENT_METRICS, ["event_date"])


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """All twenty metrics over the whole data, one row."""
    m = models(spark, folder)
    return M.query_metrics(
        {M.EVENTS: m.daily_events, M.SESSIONS: m.session_facts}, M.ALL_METRICS, fill_counts=False
    )


def metrics_by_every_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric by every dimension and shared entity that it can reach."""
    m = models(spark, folder)
    tables = {"item_dimension": m.item_dimension, "category_dimension": m.category_dimension}
    return M.metrics_by_every_dimension({M.EVENTS: m.daily_events, M.SESSIONS: m.session_facts}, tables)


def _event_kpis_by(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Event metrics by columns of the events or their items.

    Events are counted per item and visitor before the join, so that neither a
    popular item nor a busy visitor is joined row by row.
    """
    m = models(spark, folder)
    of_event = [k for k in keys if k in m.stage_events.columns]
    counted = m.stage_events.groupBy("item_id", "visitor_id", *of_event).agg(F.count(F.lit(1)).alias("n"))
    distinct = [M.METRICS[n].aggregate().alias(n) for n in ("unique_event_visitors", "unique_event_items")]
    return with_item_details(counted, m.described_items).groupBy(*keys).agg(F.sum("n").alias("total_events"), *distinct)


def event_kpis_by_root_category(spark: SparkSession, folder: str) -> DataFrame:
    """Event metrics per root category of each event's item (latest category)."""
    return _event_kpis_by(spark, folder, ["root_category_id", "root_category_label"])


def event_kpis_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Event metrics per item category, with the category's depth and path."""
    return _event_kpis_by(spark, folder, ["category_id", "category_depth", "category_path"])


def event_kpis_by_availability_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Event metrics per latest item availability and exact event type."""
    return _event_kpis_by(spark, folder, ["is_available", "event_type"])


def item_category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the category that its item had at that time.

    Event metrics by that category are published beside it, as the session
    view ``event_kpis_by_past_category``.
    """
    m = models(spark, folder)
    history = events_with_past_category(m.event_facts, m.stage_item_properties, m.category_hierarchy)
    M.query_metrics({M.EVENTS: history}, M.EVENT_METRICS, ["category_id"]).createOrReplaceTempView("event_kpis_by_past_category")
    return history


def funnel_step_conversion_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per root category, the shares of viewing sessions that add to cart and that buy.

    A session counts once in every root category that its events touch.  Events
    are folded to one row per session and item before they meet the items.
    """
    m = models(spark, folder)
    session = ["visitor_id", "session_number"]
    steps = {"viewed": VIEW, "carted": ADD_TO_CART, "bought": TRANSACTION}
    per_item = m.numbered_events.groupBy(*session, "item_id").agg(
        *[F.bool_or(F.col("event_type") == kind).alias(step) for step, kind in steps.items()]
    )
    slices = with_item_details(per_item, m.described_items).groupBy(*session, "root_category_id").agg(
        *[F.bool_or(step).alias(step) for step in steps]
    )
    counts = slices.groupBy("root_category_id").agg(
        F.count_if("viewed").alias("viewing_sessions"),
        F.count_if(F.col("viewed") & F.col("carted")).alias("cart_sessions"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("buying_sessions"),
    )
    viewing = F.col("viewing_sessions")
    return counts.select(
        "*",
        M.ratio_column(F.col("cart_sessions"), viewing).alias("add_to_cart_rate"),
        M.ratio_column(F.col("buying_sessions"), viewing).alias("purchase_rate"),
    )


def session_kpis_by_entry_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Session metrics per (first event type, last event type)."""
    m = models(spark, folder)
    return M.query_metrics(
        {M.SESSIONS: m.session_facts}, M.SESSION_METRICS, ["first_event_type", "last_event_type"]
    )


def session_kpis_by_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Session metrics per (single-event session, had a view)."""
    m = models(spark, folder)
    return M.query_metrics(
        {M.SESSIONS: m.session_facts}, M.SESSION_METRICS, ["is_single_event_session", "has_view"]
    )


_FUNNEL_METRICS = [
    "total_sessions",
    "converted_sessions",
    "cart_sessions",
    "abandoned_cart_sessions",
    "session_conversion_rate",
    "cart_abandonment_rate",
]


def session_kpis_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Session volume, conversion and abandonment per weekday, through the calendar.

    The calendar is one row per day of its fixed range, so broadcasting it
    is safe whatever the data volume; sessions outside the range drop out.
    """
    m = models(spark, folder)
    days = m.date_dimension.select(
        F.col("date").alias("session_date"), "day_of_week_number", "day_name"
    )
    sessions = m.session_facts.join(F.broadcast(days), "session_date", "inner")
    return M.query_metrics(
        {M.SESSIONS: sessions}, _FUNNEL_METRICS, ["day_of_week_number", "day_name"]
    )


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly event and session metrics side by side, each fact aggregated on its own."""
    m = models(spark, folder)
    names = ["total_events", "unique_event_visitors", "unique_event_items", *_FUNNEL_METRICS]
    names.remove("session_conversion_rate")
    names.remove("cart_abandonment_rate")
    names += ["session_conversion_rate", "cart_abandonment_rate"]
    out = M.metrics_by_time(
        {M.EVENTS: m.daily_events, M.SESSIONS: m.session_facts}, names, "month", "month_start_date"
    )
    return out


def weekly_kpis_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly events, visitors, sessions and conversion for every week of the calendar."""
    m = models(spark, folder)
    calendar = m.date_dimension.select(F.col("week_start_date"))
    return M.metrics_by_time(
        {M.EVENTS: m.daily_events, M.SESSIONS: m.session_facts},
        ["total_events", "unique_event_visitors", "total_sessions", "converted_sessions", "session_conversion_rate"],
        "week",
        "week_start_date",
        calendar=calendar,
    )


def daily_cross_fact_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, events by event day beside session events by session start day.

    They differ only where a session crosses midnight; the differences sum to 0.
    """
    m = models(spark, folder)
    ev = m.daily_events.groupBy(F.to_date("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("total_events")
    )
    se = m.session_facts.groupBy(F.col("session_date").alias("day")).agg(
        F.sum("event_count").alias("total_session_events"), F.count(F.lit(1)).alias("total_sessions")
    )
    folded = (
        ev.unionByName(se, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.coalesce(F.max("total_events"), F.lit(0)).alias("total_events"),
            F.coalesce(F.max("total_session_events"), F.lit(0)).alias("total_session_events"),
            F.coalesce(F.max("total_sessions"), F.lit(0)).alias("total_sessions"),
        )
    )
    return folded.withColumn("difference", F.col("total_events") - F.col("total_session_events"))


def visitor_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: activity from the events beside sessions and purchases from the session fact.

    Both sides are aggregated to one row per visitor before the join, so a
    very active visitor is only one row by the time it is joined.
    """
    m = models(spark, folder)
    ev = m.daily_events.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("total_events"), F.count_distinct("item_id").alias("unique_event_items")
    )
    se = m.session_facts.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if("has_transaction").alias("converted_sessions"),
        F.count_if(F.col("has_add_to_cart") & ~F.col("has_transaction")).alias("abandoned_cart_sessions"),
        F.sum("session_duration_seconds").alias("total_session_duration_seconds"),
    )
    return ev.join(se, "visitor_id", "left")


def approx_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct visitors per event day (HyperLogLog++, 1% target error).

    The sketch merges partially on each task, so no visitor list per day is
    ever shuffled; event counts stay exact.
    """
    m = models(spark, folder)
    return m.stage_events.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.approx_count_distinct("visitor_id", 0.01).cast("double").alias("unique_event_visitors_approx"),
    )


def hourly_traffic_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly events and distinct visitors over the whole span, empty hours as 0.

    The hour spine is generated from the data's first and last hour, so its
    length follows the time span, not the row count.
    """
    m = models(spark, folder)
    hourly = m.stage_events.groupBy(F.date_trunc("hour", "event_timestamp").alias("date_hour")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("visitor_id").alias("unique_event_visitors"),
    )
    bounds = hourly.agg(F.min("date_hour").alias("lo"), F.max("date_hour").alias("hi"))
    spine = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("date_hour")
    )
    filled = spine.join(hourly, "date_hour", "left")
    return filled.select(
        "date_hour",
        F.coalesce("total_events", F.lit(0)).alias("total_events"),
        F.coalesce("unique_event_visitors", F.lit(0)).alias("unique_event_visitors"),
    )


def daily_event_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day with view, cart and transaction counts as columns."""
    m = models(spark, folder)
    days = m.stage_events.withColumn("event_date", F.to_date("event_timestamp"))
    return pivot(
        days, ["event_date"], "event_type", ["view", "addtocart", "transaction"], prefix="n_"
    ).select(
        "event_date",
        F.col("n_view").cast("bigint"),
        F.col("n_addtocart").cast("bigint"),
        F.col("n_transaction").cast("bigint"),
    )


def item_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: views, cart additions, purchases, all events and distinct visitors."""
    m = models(spark, folder)
    facts = m.stage_events.filter(F.col("item_id").isNotNull())
    return facts.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == "view").alias("n_view"),
        F.count_if(F.col("event_type") == "addtocart").alias("n_addtocart"),
        F.count_if(F.col("event_type") == "transaction").alias("n_transaction"),
        F.count_distinct("visitor_id").alias("unique_event_visitors"),
    )


def _rank_top(counted: DataFrame, order: list, k: int) -> DataFrame:
    # A top-k report: the limit is the feature.  Only k rows reach the
    # single-partition numbering window.
    top = counted.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_viewed_items(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred items with the most view events; ties to the smaller id."""
    m = models(spark, folder)
    counted = (
        m.raw.events.filter((F.col("event") == "view") & F.col("itemid").isNotNull())
        .groupBy(F.col("itemid").alias("item_id"))
        .agg(F.count(F.lit(1)).alias("view_count"))
    )
    ranked = _rank_top(counted, [F.col("view_count").desc(), F.col("item_id").asc()], 100)
    return ranked.select("rank", "item_id", "view_count")


def top_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw event text with its frequency, most frequent first."""
    m = models(spark, folder)
    counted = m.raw.events.groupBy("event").agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("event").asc_nulls_last()]
    ranked = global_row_number(counted, order, "rank")
    return ranked.select(F.col("rank").cast("int"), "event", "row_count")


def top_visitors_by_events(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most active visitors by event rows, with their session counts.

    Sessions are per visitor, so only the twenty visitors' events are
    sessionized (a broadcast semi-join with a 20-row side).
    """
    m = models(spark, folder)
    counted = m.raw.events.groupBy(F.col("visitorid").alias("visitor_id")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    top = _rank_top(counted, [F.col("event_count").desc(), F.col("visitor_id").asc()], 20)
    ids = top.select("visitor_id")
    their_events = m.stage_events.join(F.broadcast(ids), "visitor_id", "left_semi")
    sessions = build_session_facts(sessionize(their_events)).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("total_sessions")
    )
    return (
        top.join(sessions, "visitor_id", "left")
        .select("rank", "visitor_id", "event_count", F.coalesce("total_sessions", F.lit(0)).alias("total_sessions"))
    )


def item_availability_by_root_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per root category, known items that are available, unavailable or unknown."""
    m = models(spark, folder)
    cats = m.category_dimension.select("category_id", "root_category_id")
    joined = m.item_dimension.join(cats, "category_id", "left")
    return joined.groupBy("root_category_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(F.col("is_available")).alias("available_items"),
        F.count_if(~F.col("is_available")).alias("unavailable_items"),
        F.count_if(F.col("is_available").isNull()).alias("unknown_items"),
    )
