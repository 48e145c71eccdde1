"""All warehouse tables, kept up to date with newly arrived raw rows.

New events can renumber sessions that are already stored, so the visitors who
have new events get all their events and sessions anew.  Items with new events
or snapshots get new rows in the item tables.  Everything else stays: rows are
dealt into buckets by visitor or item, and a refresh writes only the buckets
that it touches.  Hashed keys and other columns that follow from the rest are
not stored but added when a table is read.  Categories depend on one another, so new rows of the tree
rebuild their dimension as a whole.

The store is a folder::

    <table>/<version>/bucket=<n>   the buckets of a table that one refresh touched
    refreshed/                     one row per refresh: where every bucket of every table is since

A refresh takes effect for all tables at once, when its row is in
``refreshed``.  Until then readers see the tables as they were.  A refresh that
stopped leaves files that nobody reads and can run again; one that is complete
changes nothing if it runs again.  Refreshes must not run at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickmart.config import configure, materialized
from clickmart.functions.keys import surrogate_key_column
from clickmart.operators import items
from clickmart.operators.sessions import SESSION, described_sessions, event_facts, session_sums, session_sums_of_stored, sessionize
from clickmart.operators.staging import stage_events, stage_item_properties
from clickmart.plans.incremental import merge_latest
from clickmart.plans.models import Models
from clickmart.plans.session_updates import by_folder, column_types, read_buckets
from clickmart.sources.tables import RawTables

BUCKETS = 32
#: A bucket is written by so many tasks, since one visitor can have a large share of all events.
TASKS_PER_BUCKET = 4

#: Each table's key.
KEYS = {
    "latest_item_properties": ("item_id", "property_name"),
    "event_facts": ("event_id",),
    "session_facts": ("session_id",),
    "item_dimension": ("item_id",),
    "category_dimension": ("category_id",),
    "date_dimension": ("date_id",),
}
#: How tables follow from their stored rows, where these are not the same.
_DESCRIBED = {
    "event_facts": lambda rows: event_facts(rows.withColumn("session_id", surrogate_key_column(SESSION))),
    "session_facts": described_sessions,
}
#: The columns that tell stored rows of these tables apart, as the hashed keys do in the tables.
_STORED_KEYS = KEYS | {"event_facts": (*SESSION, "event_sequence_number"), "session_facts": SESSION}
#: The raw tree is stored beside the tables, since new categories can link old ones.
_TREE = "category_tree"
_DEALT_BY = {name: key[0] for name, key in KEYS.items()} | {"event_facts": "visitor_id", "session_facts": "visitor_id", _TREE: "categoryid"}
_REFRESHED = "batch string, number long, buckets int, columns map<string,string>, tables map<string,map<int,string>>"


def _refreshes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_REFRESHED).parquet(f"{store}/refreshed")


def _rows(spark: SparkSession, state: Row, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
    """The stored rows of a table, or of some of its buckets."""
    places = state.tables[name]
    wanted = places if buckets is None else {b: places[b] for b in buckets if b in places}
    return read_buckets(spark, by_folder(wanted), state.columns[name])


def stored_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The six tables after the newest refresh."""
    state = _refreshes(spark, store).orderBy(F.desc("number")).first()
    return {name: _DESCRIBED.get(name, lambda rows: rows)(_rows(spark, state, name)) for name in KEYS}


def changes(before: DataFrame, after: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row with the numbers of keys that were added, changed in any other column, and removed."""
    keys = list(keys)
    row = F.struct(*[name for name in after.columns if name not in keys]).alias("row")
    both = before.select(*keys, F.lit(False).alias("is_new"), row).union(after.select(*keys, F.lit(True), row))
    pairs = both.groupBy(*keys).agg(F.max(F.when(~F.col("is_new"), F.col("row"))).alias("before"), F.max(F.when(F.col("is_new"), F.col("row"))).alias("after"))
    stays = F.col("before").isNotNull() & F.col("after").isNotNull()
    return pairs.agg(
        F.count_if(F.col("before").isNull()).alias("added_rows"),
        F.count_if(stays & ~F.col("before").eqNullSafe(F.col("after"))).alias("changed_rows"),
        F.count_if(F.col("after").isNull()).alias("removed_rows"),
    )


def _first_state(spark: SparkSession, models: Models, buckets: int) -> Row:
    """The state of a store without rows."""
    columns = {name: column_types(getattr(models, name)) for name in KEYS if name not in ("category_dimension", *_DESCRIBED)}
    columns["event_facts"] = column_types(models.numbered_events.drop("session_id"))
    columns["session_facts"] = column_types(session_sums(models.numbered_events))
    columns["category_dimension"] = column_types(Models(spark, _no_rows(models.raw)).category_dimension)
    columns[_TREE] = column_types(models.raw.category_tree)
    return Row(number=0, buckets=buckets, columns=columns, tables={name: {} for name in columns})


def _no_rows(raw: RawTables) -> RawTables:
    return RawTables(raw.events.limit(0), raw.category_tree.limit(0), raw.item_properties.limit(0))


def refresh_warehouse(spark: SparkSession, store: str, batch: str, raw: RawTables, buckets: int = BUCKETS) -> DataFrame:
    """Bring the tables in ``store`` up to date with newly arrived ``raw`` rows, known by the name ``batch``.

    Returns each table's rows, and how many of its keys were added, changed and
    removed.  Any cut of the raw rows into batches, in any order, ends in the
    tables of one full build.  ``buckets`` holds for a new store.
    """
    configure(spark)
    spark.createDataFrame([], _REFRESHED).write.mode("append").parquet(f"{store}/refreshed")  # a new store has its folder now
    done = _refreshes(spark, store)
    state = done.orderBy(F.desc("number")).first() or _first_state(spark, Models(spark, raw), buckets)
    changed = {}
    if done.where(F.col("batch") == batch).isEmpty():
        before = state
        state, rebuilt = _refreshed(spark, store, state, raw)
        for name, key in _STORED_KEYS.items():
            touched = [b for b, folder in state.tables[name].items() if before.tables[name].get(b) != folder]
            if touched and not before.tables[name]:
                changed[name] = (_rows(spark, state, name).count(), 0, 0)
            elif touched:
                old, new = rebuilt.get(name) or (_rows(spark, before, name, touched), _rows(spark, state, name, touched))
                changed[name] = changes(old, new, key).first()
        row = (batch, state.number, state.buckets, state.columns, state.tables)
        spark.createDataFrame([row], _REFRESHED).coalesce(1).write.mode("append").parquet(f"{store}/refreshed")
    report = [(name, _rows(spark, state, name).count(), *changed.get(name, (0, 0, 0))) for name in KEYS]
    return spark.createDataFrame(report, "relation string, row_count long, added_rows long, changed_rows long, removed_rows long")


def _refreshed(spark: SparkSession, store: str, state: Row, raw: RawTables) -> tuple[Row, dict[str, tuple[DataFrame, DataFrame]]]:
    """Write the touched buckets of all tables and return the state that has them.

    With it come the old and new rows of the visitors with new events, by table;
    those of all others are the same as before.
    """
    version = uuid.uuid4().hex
    tables, rebuilt = dict(state.tables), {}

    def bucket(of: Column | str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(state.buckets)).cast("int").alias("bucket")

    def touched_by(keys: DataFrame) -> list[int]:
        return [row.bucket for row in keys.select(bucket(keys.columns[0])).distinct().collect()]

    def write(name: str, rows: DataFrame, touched: Iterable[int], *together: Column | str) -> DataFrame:
        """Rows equal in ``together`` are written by one task, where they take less space."""
        folder = f"{store}/{name}/{version}"
        spread = F.pmod(F.xxhash64(*(together or KEYS.get(name, rows.columns))), F.lit(TASKS_PER_BUCKET))
        dealt = rows.withColumn("bucket", bucket(_DEALT_BY[name])).repartition("bucket", spread)
        dealt.write.partitionBy("bucket").parquet(folder, compression="zstd")
        tables[name] = tables[name] | dict.fromkeys(touched, folder)
        return read_buckets(spark, {folder: list(touched)}, state.columns[name])

    # Visitors with new events.
    new_events = stage_events(raw.events)
    visitors = materialized(new_events.select("visitor_id").distinct(), "visitors")
    touched = touched_by(visitors)
    if touched:
        facts, sessions = (_rows(spark, state, name, touched) for name in ("event_facts", "session_facts"))
        old_facts, old_sessions = (rows.join(visitors, "visitor_id", "left_semi") for rows in (facts, sessions))
        numbered = materialized(sessionize(old_facts.select(*new_events.columns).union(new_events)).drop("session_id"), "sessionized")
        sums = materialized(session_sums_of_stored(numbered), "sessions")
        near = ("visitor_id", F.floor(F.col("session_number") / 100))
        stretch = F.floor(F.col("event_sequence_number") / 1000)
        write("event_facts", numbered.unionByName(facts.join(visitors, "visitor_id", "left_anti")), touched, *near, stretch)
        write("session_facts", sums.unionByName(sessions.join(visitors, "visitor_id", "left_anti")), touched, *near)
        rebuilt = {"event_facts": (old_facts, numbered), "session_facts": (old_sessions, sums)}

    # Items with new events or snapshots.
    new_items = materialized(items.item_universe(new_events, stage_item_properties(raw.item_properties)), "items")
    touched = touched_by(new_items)
    if touched:
        latest = write("latest_item_properties", merge_latest(_rows(spark, state, "latest_item_properties", touched), raw.item_properties), touched)
        known = _rows(spark, state, "item_dimension", touched).select("item_id").union(new_items).distinct()
        write("item_dimension", items.item_dimension(known, items.item_attributes(latest)), touched)

    everything = range(state.buckets)
    if not raw.category_tree.isEmpty():
        tree = write(_TREE, _rows(spark, state, _TREE).unionByName(raw.category_tree), everything)
        write("category_dimension", Models(spark, RawTables(raw.events, tree, raw.item_properties)).category_dimension, everything)
    if not state.tables["date_dimension"]:
        write("date_dimension", Models(spark, raw).date_dimension, everything)
    return Row(number=state.number + 1, buckets=state.buckets, columns=state.columns, tables=tables), rebuilt
