"""Streaming jobs stopped half way and started again, against the same results over the whole table."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryException

from clickmart.plans import model_jobs
from clickmart.sources.tables import read_events
from clickmart.streaming import jobs


def drain(query):
    query.processAllAvailable()
    query.stop()


@pytest.fixture()
def halves(spark, sf001):
    """The events in no order of time: half of them arrive late."""
    events = read_events(spark, sf001)
    late = F.pmod(F.xxhash64(*events.columns), F.lit(2)) == 0
    return [events.where(~late).repartition(3), events.where(late).repartition(3)]


def run_twice(halves, folder, start):
    for half in halves:
        half.write.mode("append").parquet(f"{folder}/landing")
        drain(start())


def test_sessions_equal_the_batch_result(spark, sf001, halves, scratch_dir):
    paths = [f"{scratch_dir}/{name}" for name in ("landing", "partials", "progress")]
    run_twice(halves, scratch_dir, lambda: jobs.start_session_stream(spark, *paths, max_files_per_trigger=1, rollup_every=2))
    found = jobs.sessions_from_partials(spark, paths[1])
    expected = model_jobs.session_facts(spark, sf001).select(*found.columns)
    assert found.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_daily_counts_equal_the_batch_result(spark, sf001, halves, scratch_dir):
    paths = [f"{scratch_dir}/{name}" for name in ("landing", "partials", "progress")]
    run_twice(halves, scratch_dir, lambda: jobs.start_daily_count_stream(spark, *paths, max_files_per_trigger=1, rollup_every=2))
    found = jobs.daily_counts_from_partials(spark, paths[1])
    expected = model_jobs.stage_events(spark, sf001).groupBy(F.to_date("event_timestamp").alias("event_date"), "event_type").agg(
        F.count("*").alias("event_count"), F.count_distinct("visitor_id").alias("visitor_count")
    )
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    # A rollup of which only some files are written yet doesn't hide the batches in it.
    spark.read.parquet(paths[1]).limit(1).drop("since", "through").write.parquet(f"{paths[1]}/since=0/through=99")
    found = jobs.daily_counts_from_partials(spark, paths[1])
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


@pytest.mark.parametrize("rollup_every", [2, 100])
def test_first_file_without_rows(spark, scratch_dir, rollup_every):
    os.mkdir(f"{scratch_dir}/landing")
    paths = [f"{scratch_dir}/{name}" for name in ("landing", "partials", "progress")]
    for i, row in enumerate(["", "1433160000000,1,view,10,\n", "1433160000001,2,view,10,\n", "1433160000002,2,view,10,\n"]):
        with open(f"{scratch_dir}/landing/{i}.csv", "w") as out:
            out.write("timestamp,visitorid,event,itemid,transactionid\n" + row)
        drain(jobs.start_daily_count_stream(spark, *paths, fmt="csv", rollup_every=rollup_every))
    assert [(r.event_count, r.visitor_count) for r in jobs.daily_counts_from_partials(spark, paths[1]).collect()] == [(3, 2)]


def test_malformed_file_appends_nothing(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/landing")
    header = "timestamp,visitorid,event,itemid,transactionid\n"
    with open(f"{scratch_dir}/landing/good.csv", "w") as out:
        out.write(header + "1433160000000,1,view,10,\n")
    start = lambda: jobs.start_event_file_ingest(spark, *(f"{scratch_dir}/{name}" for name in ("landing", "table", "progress")))
    drain(start())
    with open(f"{scratch_dir}/landing/bad.csv", "w") as out:  # deliberately corrupted
        out.write(header + "1433160000001,2,view,10,\nyesterday,3,view,10,\n")
    with pytest.raises(StreamingQueryException):
        drain(start())
    assert [r.visitorid for r in spark.read.parquet(f"{scratch_dir}/table").collect()] == [1]
