"""Structured Streaming jobs over arriving raw events.

Events land as files in a folder (Parquet or headed CSV) and are read with
the fixed raw event schema.

- :func:`start_session_stream`: sessions with a 30-minute inactivity gap.
- :func:`start_daily_count_stream`: rows and distinct visitors per (UTC day,
  event type).
- :func:`start_event_file_ingest`: append each new CSV file to the raw event
  table exactly once, all or nothing.

The first two keep no state in the stream.  Each batch is reduced to *partial
results* that can be added up in any order, written to a folder of its own, and
combined when someone reads the report.  So every row counts however late it
arrives, a busy visitor is spread over many tasks, and a batch that is run
again after a stop replaces its own folder.  Every so often a batch adds up all
partial results before it, so that readers open a limited number of folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.config import configure
from clickmart.operators.sessions import DEFAULT_GAP_SECONDS
from clickmart.schemas import ADD_TO_CART, EVENTS_SCHEMA, TRANSACTION, VIEW
from clickmart.sources.csv import READ_OPTIONS

GAP_MS = DEFAULT_GAP_SECONDS * 1000

#: Every so many batches, one adds up all partial results so far.
ROLLUP_EVERY = 100


def read_event_stream(
    spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw events arriving as files in ``landing``, with the fixed schema."""
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        return reader.options(**READ_OPTIONS).csv(landing)
    return reader.format(fmt).load(landing)


# -- partial results ------------------------------------------------------------------


def _complete_rollups(path: str) -> str:
    """Where the last batch of each rollup is noted once all of its files are written."""
    return f"{path.rstrip('/')}_rollups"


def read_partials(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The partial results that together cover every batch (before a given one) once.

    A rollup that isn't written to its end doesn't count yet; the batches in it do.
    """
    rollups = spark.read.schema("through long").parquet(_complete_rollups(path))
    parts = spark.read.parquet(path)
    if before is not None:
        rollups, parts = rollups.where(F.col("through") < before), parts.where(F.col("through") < before)
    newest = rollups.agg(F.coalesce(F.max("through"), F.lit(0))).first()[0]
    # The first batch is its own rollup.
    own = (F.col("since") > newest) | ((F.col("since") == 0) & (F.col("through") == newest))
    return parts.where(own).drop("since", "through")


def _keep_partials(
    events: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    add_up: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    rollup_every: int,
) -> StreamingQuery:
    """Write each batch's partial results to ``path/since=<first batch>/through=<last batch>``."""
    spark, rollups = events.sparkSession, _complete_rollups(path)
    spark.createDataFrame([], "through long").write.mode("append").parquet(rollups)

    def write(batch: DataFrame, batch_id: int) -> None:
        found, since = partial(batch), batch_id
        is_rollup = batch_id > 0 and batch_id % rollup_every == 0
        if is_rollup:
            if not batch.sparkSession.read.schema("through long").parquet(rollups).where(F.col("through") == batch_id).isEmpty():
                return  # it was complete before the query stopped
            found, since = add_up(read_partials(batch.sparkSession, path, batch_id).unionByName(found)), 0
        found.write.mode("overwrite").parquet(f"{path}/since={since}/through={batch_id}")
        if is_rollup:
            batch.sparkSession.createDataFrame([(batch_id,)], "through long").coalesce(1).write.mode("append").parquet(rollups)

    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


# -- sessions -------------------------------------------------------------------------

_COUNTS = ("event_count", "view_count", "add_to_cart_count", "transaction_count")


def session_slots(events: DataFrame) -> DataFrame:
    """Raw events reduced to one row per visitor and half hour: first and last time, and counts.

    A slot is as wide as the inactivity gap, so no session ends within one.
    """
    kind = F.col("event")
    return events.groupBy("visitorid", F.floor(F.col("timestamp") / F.lit(GAP_MS)).alias("slot")).agg(
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(kind == VIEW).alias("view_count"),
        F.count_if(kind == ADD_TO_CART).alias("add_to_cart_count"),
        F.count_if(kind == TRANSACTION).alias("transaction_count"),
    )


def add_up_slots(slots: DataFrame) -> DataFrame:
    """One row per visitor and slot, from any number of them."""
    return slots.groupBy("visitorid", "slot").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), *[F.sum(c).alias(c) for c in _COUNTS]
    )


def start_session_stream(
    spark: SparkSession,
    landing: str,
    partials_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    rollup_every: int = ROLLUP_EVERY,
) -> StreamingQuery:
    """Keep the partial results from which :func:`sessions_from_partials` makes the sessions."""
    configure(spark)
    events = read_event_stream(spark, landing, fmt, max_files_per_trigger)
    return _keep_partials(events, session_slots, add_up_slots, partials_path, checkpoint, rollup_every)


def sessions_from_partials(spark: SparkSession, partials_path: str) -> DataFrame:
    """Per visitor session: bounds, all rows and the three funnel step counts.

    A late row can lengthen or join sessions seen before.  A visitor's slots,
    whose number is bounded by the time span, are put in order; the events are not.
    """
    by_visitor = Window.partitionBy("visitorid").orderBy("slot")
    opens = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(by_visitor) > GAP_MS, F.lit(True))
    slots = add_up_slots(read_partials(spark, partials_path)).withColumn("opens", opens.cast("long"))
    numbered = slots.withColumn("session", F.sum("opens").over(by_visitor))
    return numbered.groupBy(F.col("visitorid").alias("visitor_id"), "session").agg(
        F.timestamp_millis(F.min("first_ms")).alias("session_started_at"),
        F.timestamp_millis(F.max("last_ms")).alias("session_ended_at"),
        *[F.sum(c).alias(c) for c in _COUNTS],
    ).drop("session")


# -- daily counts ------------------------------------------------------------------------


def daily_visitor_counts(events: DataFrame) -> DataFrame:
    """Rows per (UTC day, event type, visitor)."""
    day = F.to_date(F.timestamp_millis("timestamp")).alias("event_date")
    return events.groupBy(day, "event", "visitorid").agg(F.count(F.lit(1)).alias("rows"))


def add_up_visitor_counts(counts: DataFrame) -> DataFrame:
    """One row per (day, type, visitor), from any number of them."""
    return counts.groupBy("event_date", "event", "visitorid").agg(F.sum("rows").alias("rows"))


def start_daily_count_stream(
    spark: SparkSession,
    landing: str,
    partials_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    rollup_every: int = ROLLUP_EVERY,
) -> StreamingQuery:
    """Keep the partial results that :func:`daily_counts_from_partials` adds up."""
    configure(spark)
    events = read_event_stream(spark, landing, fmt, max_files_per_trigger)
    return _keep_partials(events, daily_visitor_counts, add_up_visitor_counts, partials_path, checkpoint, rollup_every)


def daily_counts_from_partials(spark: SparkSession, partials_path: str) -> DataFrame:
    """Rows and distinct visitors per (day, event type)."""
    counts = add_up_visitor_counts(read_partials(spark, partials_path))
    return counts.groupBy("event_date", F.col("event").alias("event_type")).agg(
        F.sum("rows").alias("event_count"), F.count(F.lit(1)).alias("visitor_count")
    )


# -- exactly-once file ingest ------------------------------------------------------------


def start_event_file_ingest(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append every new headed CSV file in ``landing`` to the Parquet table at ``table_path``.

    Files are parsed with the fixed event schema in fail-fast mode, so a bad
    file fails its batch and nothing of it is committed.  The checkpoint
    remembers which files were processed and the file sink's commit log makes
    each batch's output visible exactly once, across stops and restarts.
    """
    configure(spark)
    events = read_event_stream(spark, landing, "csv", max_files_per_trigger)
    return (
        events.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .start(table_path)
    )
