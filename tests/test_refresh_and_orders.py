"""Refreshes of the stored warehouse, journeys to orders, and recommended items."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickmart.operators.sessions import sessionize
from clickmart.operators.staging import stage_events
from clickmart.plans import recommendations as R
from clickmart.plans.models import Models
from clickmart.plans.order_journeys import journeys
from clickmart.plans.refresh import KEYS, changes, refresh_warehouse, stored_tables
from clickmart.schemas import CATEGORY_TREE_SCHEMA, EVENTS_SCHEMA, ITEM_PROPERTIES_SCHEMA
from clickmart.sources.tables import RawTables

MINUTE = 60_000
MONDAY = 1_433_116_800_000  # 2015-06-01 00:00 UTC


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def random_events(pick, n=250):
    types = ["view", "view", "view", "addtocart", "transaction", "other"]
    rows = []
    for _ in range(n):
        kind = pick.choice(types)
        order = pick.choice([None, 1, 2, 3]) if kind == "transaction" else None
        rows.append((MONDAY + pick.randrange(400) * 11 * MINUTE, pick.randrange(6), kind, pick.choice([None, 1, 2, 3, 4]), order))
    return rows + rows[:10]


def test_any_cut_into_refreshes_gives_the_full_build(spark, scratch_dir):
    pick = random.Random(4)
    events = random_events(pick)
    tree = [(1, None), (2, 1), (3, 2), (4, 9), (5, None)]
    props = [(MONDAY + pick.randrange(9) * MINUTE, pick.randrange(8), name, value) for _ in range(60) for name, value in [("categoryid", str(pick.randint(1, 5))), ("available", pick.choice("01")), ("7", "x")]]
    schemas = (EVENTS_SCHEMA, CATEGORY_TREE_SCHEMA, ITEM_PROPERTIES_SCHEMA)
    raw = lambda *parts: RawTables(*(spark.createDataFrame(rows, schema) for rows, schema in zip(parts, schemas)))

    batches = {"a": raw(events[100:], tree[2:], props[:50]), "b": raw([], [], []), "c": raw(events[:100], tree[:2], props[50:])}
    counts = dict.fromkeys(KEYS, 0)
    for name in ("a", "b", "b", "c"):
        before = {t: rows_of(df) for t, df in stored_tables(spark, scratch_dir).items()} if name != "a" else {}
        for r in refresh_warehouse(spark, scratch_dir, name, batches[name], buckets=3).collect():
            assert r.row_count == counts[r.relation] + r.added_rows - r.removed_rows
            counts[r.relation] = r.row_count
            assert name != "b" or (r.added_rows, r.changed_rows, r.removed_rows) == (0, 0, 0)
        assert name != "b" or before == {t: rows_of(df) for t, df in stored_tables(spark, scratch_dir).items()}
    full = Models(spark, raw(events, tree, props))
    for name, stored in stored_tables(spark, scratch_dir).items():
        assert rows_of(stored) == rows_of(getattr(full, name).select(*stored.columns)), name
    again = refresh_warehouse(spark, scratch_dir, "a", batches["a"]).collect()
    assert {r.relation: r.row_count for r in again} == counts and not any(r.added_rows or r.changed_rows or r.removed_rows for r in again)


def test_hashed_keys_are_not_stored(spark, scratch_dir):
    raw = RawTables(*(spark.createDataFrame(rows, schema) for rows, schema in [(random_events(random.Random(1), 9), EVENTS_SCHEMA), ([], CATEGORY_TREE_SCHEMA), ([], ITEM_PROPERTIES_SCHEMA)]))
    refresh_warehouse(spark, scratch_dir, "a", raw, buckets=2)
    for name, key in (("event_facts", "event_id"), ("session_facts", "session_id")):
        assert key not in spark.read.parquet(f"{scratch_dir}/{name}/*").columns
        assert key in stored_tables(spark, scratch_dir)[name].columns


def test_changes_take_null_as_a_key_and_as_a_value(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k long, a string, b int")
    before = table((None, "x", 1), (1, None, None), (2, None, 5), (3, "gone", 1))
    after = table((None, "y", 1), (1, None, None), (2, None, None), (4, None, None))
    assert tuple(changes(before, after, ["k"]).first()) == (1, 2, 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_order_journeys_match_brute_force(spark, seed):
    staged = stage_events(spark.createDataFrame(random_events(random.Random(seed)), EVENTS_SCHEMA))
    visitors = defaultdict(list)
    for r in sessionize(staged).collect():
        visitors[r.visitor_id].append(r)
    expected = Counter()
    for visitor, own in visitors.items():
        orders = defaultdict(list)
        for r in own:
            if r.event_type == "transaction":
                orders[r.transaction_id, None if r.transaction_id else r.event_timestamp].append(r)
        times = {key: min(r.event_timestamp for r in rows) for key, rows in orders.items()}
        for key, rows in orders.items():
            at = times[key]
            last = max((t for t in times.values() if t < at), default=dt.datetime.min)
            way = [r for r in own if r.event_type != "transaction" and last < r.event_timestamp <= at]
            views = [r for r in way if r.event_type == "view"]
            start = min((r.event_timestamp for r in way), default=None)
            expected[
                visitor, key[0], at, len({r.item_id for r in rows} - {None}), last > dt.datetime.min, start,
                None if start is None else int((at - start).total_seconds()), len({r.session_id for r in way}),
                len(views), sum(r.event_type == "addtocart" for r in way), len({r.item_id for r in views} - {None}),
            ] += 1
    assert rows_of(journeys(staged)) == expected and len(expected) > 20


def test_popular_new_items_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(R, "SHARED_PLACES", 6)
    pick = random.Random(8)
    pairs = {(v, int(pick.random() ** 2 * 30)) for v in range(12) for _ in range(pick.choice([1, 5, 60]))}
    seen = spark.createDataFrame(sorted(pairs), "visitor_id long, item_id long")
    popular = sorted(Counter(i for _, i in pairs).items(), key=lambda x: (-x[1], x[0]))
    expected = {(v, i) for v in range(12) for i in [i for i, _ in popular if (v, i) not in pairs][:10]}
    found = R.popular_new_items(seen, R.item_interest(seen)).select("visitor_id", "item_id")
    assert rows_of(found) == Counter(expected)


def test_linked_items_come_first(spark):
    """All 30 visitors of item 1 moved on to item 2; other items are as popular, but nothing leads to them."""
    pairs = [(v, i) for v in range(30) for i in (1, 2)] + [(v, i) for v in range(100, 400) for i in (v % 10 + 10,)] + [(999, 1)]
    seen = spark.createDataFrame(pairs, "visitor_id long, item_id long")
    interest = R.item_interest(seen)
    moves = spark.createDataFrame([(v, 1, 2) for v in range(30)] + [(200, 10, 11)], "visitor_id long, item_id long, next_item_id long")
    links = R.item_links(moves, interest)
    assert [(r.item_id, r.next_item_id) for r in links.collect()] == [(1, 2)]
    ranked = R.ranked_interest(seen, interest, links, R.popular_new_items(seen, interest))
    own = ranked.where("visitor_id = 999").orderBy("recommendation_rank").collect()
    assert [r.recommendation_rank for r in own] == list(range(1, 11)) and own[0].item_id == 2 and own[0].score > own[1].score
    assert ranked.join(seen, ["visitor_id", "item_id"]).isEmpty() and ranked.where(F.col("score").isNull()).isEmpty()
