"""Sessionization and the two facts built on it.

A session is a run of one visitor's events in which no gap between
consecutive events is strictly longer than the inactivity gap (30 minutes by
default).  Midnight does not split a session and sessions have no maximum
length.

Skew-safe plan
--------------
A crawler-like visitor can own a large share of all rows, so partitioning the
sessionizing window by visitor alone would put all of that visitor's events in
one task.  Instead each visitor's timeline is cut into *slots* of
``slot_ms <= gap_ms`` milliseconds (``slot = epoch_ms div slot_ms``) and the
row-level window runs per ``(visitor_id, slot)``.

Inside a slot no two events are more than ``slot_ms - 1`` ms apart, so no gap
inside a slot can exceed the threshold: only the first row of a slot can open
a session.  Whether it does depends only on the previous non-empty slot's
latest time.  A small per-slot summary (first time, last time, row count),
computed with a partially aggregated ``groupBy``, is enough to stitch slots
together with a window per visitor whose length is bounded by the number of
slots in the data's time span, not by the data volume.  The summary is joined
back to the rows on ``(visitor_id, slot)``, the same key the row window is
partitioned by, so the big side is shuffled exactly once and sorted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.keys import surrogate_key_column
from clickmart.functions.time import whole_seconds_between, whole_seconds_between_millis
from clickmart.schemas import ADD_TO_CART, TRANSACTION, VIEW

DEFAULT_GAP_SECONDS = 30 * 60

SESSIONIZED_COLUMNS = (
    "session_id",
    "visitor_id",
    "item_id",
    "event_timestamp",
    "event_type",
    "transaction_id",
    "event_sequence_number",
    "seconds_since_previous_event",
)


def event_order(ms: Column | str = "_ms") -> list[Column]:
    """The order of one visitor's events.

    Time first, then item (nulls last), event text in binary order, then
    transaction id with null read as -1, which column ``_transaction`` holds.  Rows equal in all of these are exact
    repeats and interchangeable.
    """
    return [
        F.col(ms) if isinstance(ms, str) else ms,
        F.col("item_id").asc_nulls_last(),
        F.col("event_type"),
        F.col("_transaction"),
    ]


def sessionize(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    slot_ms: int | None = None,
) -> DataFrame:
    """Assign each staged event its session, position and time since the previous event.

    ``events`` has the staged event columns.  Output (one row per input row):
    ``session_id`` (MD5 of ``'<visitor_id>-<session number>'``), the event
    columns, ``event_sequence_number`` from 1 within the session,
    ``seconds_since_previous_event`` (null on a session's first event, else
    the gap rounded half up to whole seconds) and ``session_number`` from 1
    within the visitor.

    ``slot_ms`` bounds how much of one visitor's timeline a single task
    sorts; it defaults to the gap and must not exceed it.
    """
    gap_ms = int(gap_seconds) * 1000
    if gap_ms < 0:
        raise ValueError("gap_seconds must not be negative")
    slot_ms = gap_ms if slot_ms is None else int(slot_ms)
    if slot_ms <= 0 or slot_ms > max(gap_ms, 1):
        raise ValueError("slot_ms must be positive and at most the gap")

    rows = events.withColumn("_ms", F.unix_millis("event_timestamp")).withColumn(
        "_slot", F.floor(F.col("_ms") / F.lit(slot_ms))
    ).withColumn("_transaction", F.coalesce("transaction_id", F.lit(-1)))  # a column, so that both windows share one sort

    # Per (visitor, slot): the first and last instant and the row count.
    slots = rows.groupBy("visitor_id", "_slot").agg(
        F.min("_ms").alias("_first_ms"),
        F.max("_ms").alias("_last_ms"),
        F.count(F.lit(1)).alias("_n_rows"),
    )
    by_visitor = Window.partitionBy("visitor_id").orderBy("_slot")
    running = by_visitor.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = (
        slots.withColumn("_prev_last_ms", F.lag("_last_ms").over(by_visitor))
        .withColumn(
            "_opens",
            F.col("_prev_last_ms").isNull()
            | (F.col("_first_ms") - F.col("_prev_last_ms") > F.lit(gap_ms)),
        )
        .withColumn("_rows_through", F.sum("_n_rows").over(running))
        .withColumn("_session_number", F.sum(F.col("_opens").cast("long")).over(running))
        # Rows of this visitor before the slot where the current session opened.
        .withColumn(
            "_rows_before_session",
            F.max(F.when(F.col("_opens"), F.col("_rows_through") - F.col("_n_rows"))).over(running),
        )
        .select(
            "visitor_id",
            "_slot",
            "_prev_last_ms",
            "_opens",
            "_session_number",
            # Rows of the same session in earlier slots.
            (F.col("_rows_through") - F.col("_n_rows") - F.col("_rows_before_session")).alias(
                "_carried_rows"
            ),
        )
    )

    in_slot = Window.partitionBy("visitor_id", "_slot").orderBy(*event_order())
    ranked = rows.withColumn("_rn", F.row_number().over(in_slot).cast("long")).withColumn(
        "_prev_ms", F.lag("_ms").over(in_slot)
    )
    joined = ranked.join(slots, ["visitor_id", "_slot"], "inner")

    first_in_slot = F.col("_rn") == 1
    since_previous = (
        F.when(~first_in_slot, whole_seconds_between_millis(F.col("_prev_ms"), F.col("_ms")))
        .when(~F.col("_opens"), whole_seconds_between_millis(F.col("_prev_last_ms"), F.col("_ms")))
        .otherwise(F.lit(None).cast("int"))
    )
    out = joined.select(
        surrogate_key_column([F.col("visitor_id"), F.col("_session_number")]).alias("session_id"),
        "visitor_id",
        "item_id",
        "event_timestamp",
        "event_type",
        "transaction_id",
        (F.col("_carried_rows") + F.col("_rn")).alias("event_sequence_number"),
        since_previous.alias("seconds_since_previous_event"),
        F.col("_session_number").alias("session_number"),
    )
    return out


def _count_type(event_type: str) -> Column:
    return F.count_if(F.col("event_type") == F.lit(event_type))


def _first_time_of(event_type: str) -> Column:
    return F.min(F.when(F.col("event_type") == F.lit(event_type), F.col("event_timestamp")))


SESSION = ("visitor_id", "session_number")


def _session_aggregates() -> list[Column]:
    return [
        F.min("event_timestamp").alias("session_started_at"),
        F.max("event_timestamp").alias("session_ended_at"),
        F.count(F.lit(1)).alias("event_count"),
        _count_type(VIEW).alias("view_count"),
        _count_type(ADD_TO_CART).alias("add_to_cart_count"),
        _count_type(TRANSACTION).alias("transaction_count"),
        F.min_by("event_type", "event_sequence_number").alias("first_event_type"),
        F.max_by("event_type", "event_sequence_number").alias("last_event_type"),
        _first_time_of(VIEW).alias("_first_view_at"),
        _first_time_of(ADD_TO_CART).alias("_first_cart_at"),
        _first_time_of(TRANSACTION).alias("_first_transaction_at"),
    ]


def session_sums(sessionized: DataFrame) -> DataFrame:
    """One row per visitor and session number with all that :func:`described_sessions` needs.

    A single aggregation with partial (map-side) combining: entry and exit
    types use ``min_by``/``max_by`` on the sequence number rather than a
    window and a self-join, and the distinct item count is planned by
    Spark as a two-level aggregation keyed by (session, item), so one very
    long session is spread over many tasks.
    """
    return sessionized.groupBy(*SESSION).agg(*_session_aggregates(), F.count_distinct("item_id").alias("distinct_item_count"))


def session_sums_of_stored(sessionized: DataFrame) -> DataFrame:
    """The same as :func:`session_sums`, for rows that are cheap to read twice.

    Items are counted on their own, so that the other sums aren't shuffled once
    per session and item.
    """
    items = sessionized.select(*SESSION, "item_id").distinct().groupBy(*SESSION).agg(F.count("item_id").alias("distinct_item_count"))
    return sessionized.groupBy(*SESSION).agg(*_session_aggregates()).join(items, list(SESSION))


def session_facts(sessionized: DataFrame) -> DataFrame:
    """One row per session: bounds, counts, funnel flags, entry/exit types, time to each step."""
    return described_sessions(session_sums(sessionized))


def described_sessions(sums: DataFrame) -> DataFrame:
    """The session facts that follow from :func:`session_sums`; the text key is hashed once per session."""
    start = F.col("session_started_at")
    return sums.select(
        surrogate_key_column(SESSION).alias("session_id"),
        "visitor_id",
        "session_started_at",
        "session_ended_at",
        F.to_date(start).alias("session_date"),
        whole_seconds_between(start, F.col("session_ended_at")).alias("session_duration_seconds"),
        "event_count",
        "view_count",
        "add_to_cart_count",
        "transaction_count",
        "distinct_item_count",
        (F.col("view_count") > 0).alias("has_view"),
        (F.col("add_to_cart_count") > 0).alias("has_add_to_cart"),
        (F.col("transaction_count") > 0).alias("has_transaction"),
        (F.col("event_count") == 1).alias("is_single_event_session"),
        "first_event_type",
        "last_event_type",
        whole_seconds_between(start, F.col("_first_view_at")).alias("seconds_to_first_view"),
        whole_seconds_between(start, F.col("_first_cart_at")).alias("seconds_to_first_add_to_cart"),
        whole_seconds_between(start, F.col("_first_transaction_at")).alias(
            "seconds_to_first_transaction"
        ),
    )


def event_facts(sessionized: DataFrame, *more: str) -> DataFrame:
    """The event fact: each sessionized event keyed by session and position, with ``more`` columns at the end.

    ``event_id`` hashes ``'<session_id>-<event_sequence_number>'``, so exact
    repeats of a raw row still get distinct keys.  ``event_date`` is the
    event time truncated to midnight UTC and stays a timestamp.
    """
    return sessionized.select(
        surrogate_key_column([F.col("session_id"), F.col("event_sequence_number")]).alias("event_id"),
        "visitor_id",
        "item_id",
        "transaction_id",
        "event_timestamp",
        F.date_trunc("day", F.col("event_timestamp")).alias("event_date"),
        "event_type",
        "event_sequence_number",
        "seconds_since_previous_event",
        *more,
    )
