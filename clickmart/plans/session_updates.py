"""Session facts that are kept up to date as events arrive in batches.

A late event can lengthen, join or renumber sessions that are already stored,
so every visitor with new events gets all their sessions anew; everyone else's
rows stay as they are.  Visitors are dealt into buckets, and a batch rewrites
only the buckets that it touches.  Columns that follow from others, such as the
hashed keys, are not stored but added when the sessions are read.

The store is a folder::

    events/batch=<version>/bucket=<n>   the events of one batch
    sessions/<version>/bucket=<n>       the sessions of the buckets that one batch touched
    merged/                             one row per merged batch: what the store consists of since

A batch counts once its row is in ``merged``, which is a single file and thus
written as a whole.  A batch that stopped before leaves files that nobody
reads, and can run again; one that is already merged is left out.  Batches must
not be merged at the same time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickmart.config import configure, materialized
from clickmart.operators.sessions import SESSION, described_sessions, session_sums_of_stored, sessionize
from clickmart.operators.staging import stage_events
from clickmart.schemas import EVENTS_SCHEMA

BUCKETS = 64
_MERGED = "batch string, number long, buckets int, events string, sessions map<int,string>"


def _merged_batches(spark: SparkSession, store: str) -> list[Row]:
    """The merged batches, oldest first, each with its events and the folder of every bucket's sessions."""
    return spark.read.schema(_MERGED).parquet(f"{store}/merged").orderBy("number").collect()


def read_buckets(spark: SparkSession, folders: dict[str, list[int]], schema: str) -> DataFrame:
    """The rows of the given buckets of each folder; there are no more folders than buckets."""
    schema = f"{schema}, bucket int"
    parts = [spark.read.schema(schema).parquet(folder).where(F.col("bucket").isin(own)) for folder, own in folders.items()]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)).drop("bucket")


def column_types(df: DataFrame) -> str:
    """The columns of stored rows, but for the bucket, as ``name type, ...``."""
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes if name != "bucket")


def by_folder(buckets: dict[int, str]) -> dict[str, list[int]]:
    folders = defaultdict(list)
    for bucket, folder in buckets.items():
        folders[folder].append(bucket)
    return folders


def stored_sessions(spark: SparkSession, store: str) -> DataFrame:
    """The session facts after the newest merged batch."""
    columns = column_types(session_sums_of_stored(_numbered(spark.createDataFrame([], EVENTS_SCHEMA))))
    return described_sessions(read_buckets(spark, by_folder(_merged_batches(spark, store)[-1].sessions), columns))


def _numbered(events: DataFrame) -> DataFrame:
    """What sessions are built from."""
    return sessionize(stage_events(events)).select(*SESSION, "item_id", "event_timestamp", "event_type", "event_sequence_number")


def session_facts(events: DataFrame) -> DataFrame:
    """The session facts of raw events as they are stored, without the columns that follow from others."""
    return session_sums_of_stored(materialized(_numbered(events), "sessionized"))


def merge_events(spark: SparkSession, store: str, batch: str, events: DataFrame, buckets: int = BUCKETS) -> None:
    """Bring the store up to date with the raw ``events`` of one batch, known by its name.

    ``buckets`` holds for a new store; one that exists keeps its own number.
    """
    configure(spark)
    spark.createDataFrame([], _MERGED).write.mode("append").parquet(f"{store}/merged")  # a new store has its folder now
    merged = _merged_batches(spark, store)
    if any(row.batch == batch for row in merged):
        return
    last = merged[-1] if merged else Row(number=0, buckets=buckets, sessions={})
    bucket = lambda visitor: F.pmod(F.xxhash64(visitor), F.lit(last.buckets)).cast("int").alias("bucket")
    version = uuid.uuid4().hex

    # A busy visitor's events are written by several tasks.
    arrived, raw = f"{store}/events/batch={version}", EVENTS_SCHEMA.fieldNames()
    dealt = events.select(*raw, bucket("visitorid")).repartition("bucket", F.pmod(F.xxhash64("timestamp"), F.lit(4)))
    dealt.write.partitionBy("bucket").parquet(arrived, compression="zstd")
    stored_events = spark.read.schema(f"{column_types(dealt)}, batch string, bucket int").option("basePath", f"{store}/events")
    new = stored_events.parquet(arrived)
    touched = [row.bucket for row in new.select("bucket").distinct().collect()]

    visitors = new.select("visitorid").distinct()
    history = stored_events.parquet(*(row.events for row in merged), arrived).where(F.col("bucket").isin(touched))
    if merged:
        history = history.join(visitors, "visitorid", "left_semi")
    rebuilt = session_facts(history.select(*raw))
    earlier = by_folder({b: folder for b, folder in last.sessions.items() if b in touched})
    others = read_buckets(spark, earlier, column_types(rebuilt)).join(visitors.toDF("visitor_id"), "visitor_id", "left_anti")
    written = f"{store}/sessions/{version}"
    rebuilt.unionByName(others).withColumn("bucket", bucket("visitor_id")).repartition("bucket").write.partitionBy("bucket").parquet(written, compression="zstd")

    row = (batch, last.number + 1, last.buckets, arrived, last.sessions | dict.fromkeys(touched, written))
    spark.createDataFrame([row], _MERGED).coalesce(1).write.mode("append").parquet(f"{store}/merged")
