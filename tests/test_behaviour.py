"""Next items, retention, cart risk, repaired events, session updates and metrics by every dimension."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickmart.operators.items import property_history
from clickmart.operators.sessions import session_facts, sessionize
from clickmart.operators.staging import stage_events
from clickmart.plans import behaviour_jobs as B
from clickmart.plans import metrics as M
from clickmart.plans import report_jobs, warehouse_jobs
from clickmart.plans.dimensions import reachable_dimensions
from clickmart.plans.model_jobs import models
from clickmart.plans.models import Models
from clickmart.plans.repair import repaired_events
from clickmart.plans.session_updates import merge_events, stored_sessions
from clickmart.plans.warehouse import DECLARED_CHECKS
from clickmart.sources.publish import publish_table
from clickmart.sources.tables import PROPERTY_PART_TABLES, RawTables, read_events
from test_reports import shop

EVENTS = "timestamp long, visitorid long, event string, itemid long, transactionid long"
DAY = 86_400_000
MONDAY = 1_433_116_800_000  # 2015-06-01 00:00 UTC


def folder_of(spark, folder, rows):
    """A folder of raw tables that holds just these events."""
    spark.createDataFrame([], "categoryid long, parentid long").write.parquet(f"{folder}/category_tree.parquet")
    for part in PROPERTY_PART_TABLES:
        spark.createDataFrame([], "timestamp long, itemid long, property string, value string").write.parquet(f"{folder}/{part}.parquet")
    spark.createDataFrame(rows, EVENTS).write.parquet(f"{folder}/site_events.parquet")
    return folder


def test_reachable_dimensions():
    assert {"event_type", "item_id", "is_available", "category_id", "root_category_label"} < set(reachable_dimensions(M.EVENTS))
    assert set(reachable_dimensions(M.EVENTS)) & set(reachable_dimensions(M.SESSIONS)) == {"visitor_id"}


def test_metrics_by_every_dimension(spark, shop):
    found = report_jobs.metrics_by_every_dimension(spark, shop).collect()
    by = lambda name, *columns: {r.dimension_value: tuple(r[c] for c in columns) for r in found if r.dimension_name == name}
    events = ("total_events", "unique_event_visitors", "unique_event_items", "total_sessions")
    assert by("is_available", *events) == {"true": (4, 1, 1, None), None: (4, 2, 1, None)}
    assert by("category_path", *events) == {"1 > 2 > 3": (4, 1, 1, None), "1": (3, 2, 1, None), None: (1, 1, 0, None)}
    assert by("category_depth", "total_events") == {"1": (3,), "3": (4,), None: (1,)}
    assert by("event_date", "total_events") == {"2015-06-01": (8,)}
    assert by("has_transaction", "total_events", "total_sessions", "cart_abandonment_rate") == {"true": (None, 1, 0.0), "false": (None, 2, 1.0)}
    assert by("visitor_id", *events, "session_conversion_rate") == {"1": (5, 1, 2, 2, 0.5), "2": (3, 1, 1, 1, 0.0)}
    assert len({r.dimension_name for r in found}) == 20
    for total, fact in (("total_events", M.EVENTS), ("total_sessions", M.SESSIONS)):
        for name in reachable_dimensions(fact):
            assert sum(n for (n,) in by(name, total).values()) == {M.EVENTS: 8, M.SESSIONS: 3}[fact]


def test_events_are_not_repeated_for_each_dimension(spark, scratch_dir, monkeypatch):
    repeated, by_dimension = [], M._by_dimension
    monkeypatch.setattr(M, "_by_dimension", lambda rows, *more: repeated.append(rows.count()) or by_dimension(rows, *more))
    rows = [(MONDAY + i * 1000, i % 2, "view", i % 3, None) for i in range(300)]
    found = report_jobs.metrics_by_every_dimension(spark, folder_of(spark, scratch_dir, rows)).collect()
    assert {r.total_events for r in found if r.dimension_name == "category_id"} == {300}
    assert repeated and max(repeated) <= 3


def test_queries_join_the_dimensions_that_they_need(spark, shop):
    m = models(spark, shop)
    tables = {"item_dimension": m.item_dimension, "category_dimension": m.category_dimension}
    found = M.query_metrics({M.EVENTS: m.daily_events}, ["total_events"], ["root_category_id", "event_type"], dimensions=tables)
    assert Counter(map(tuple, found.collect())) == Counter(
        {(1, "view", 4): 1, (1, "addtocart", 2): 1, (1, "transaction", 1): 1, (None, "view", 1): 1}
    )
    with pytest.raises(ValueError):
        M.query_metrics({M.SESSIONS: m.session_facts}, ["total_sessions"], ["category_id"], dimensions=tables)


def test_next_items_match_brute_force(spark, sf001):
    sessions = defaultdict(list)
    for r in models(spark, sf001).numbered_events.where("item_id is not null").orderBy("event_sequence_number").collect():
        sessions[r.visitor_id, r.session_number].append(r.item_id)
    moves = {(visitor, a, b) for (visitor, _), own in sessions.items() for a, b in zip(own, own[1:]) if a != b}
    expected = defaultdict(list)
    for (item, after), n in Counter((a, b) for _, a, b in moves).items():
        expected[item].append((-n, after))
    found = Counter(map(tuple, B.next_item_recommendations(spark, sf001).collect()))
    assert found == Counter((item, i + 1, after, -n) for item, own in expected.items() for i, (n, after) in enumerate(sorted(own)[:10]))
    # However finely sessions are cut, no step is lost.
    cut = B.item_moves(models(spark, sf001).numbered_events, per_task=2).distinct()
    assert {tuple(r) for r in cut.collect()} == moves


@pytest.mark.parametrize("long_session", [1000, 7, 4])  # no long sessions, fewer than five for most paths, and many
def test_frequent_paths_match_brute_force(spark, scratch_dir, long_session):
    pick = random.Random(5)
    sessions = [[pick.randrange(4) for _ in range(pick.randint(1, 8))] for _ in range(60)]
    rows = [(MONDAY + i * 1000, v, "view", item, None) for v, own in enumerate(sessions) for i, item in enumerate(own)]
    held = Counter()
    for own in sessions:
        paths = {tuple(own[i] for i in range(len(own)) if chosen >> i & 1) for chosen in range(1, 2 ** len(own))}
        held.update(p for p in paths if len(p) > 1 and all(a != b for a, b in zip(p, p[1:])))
    found = B.frequent_session_paths(spark, folder_of(spark, scratch_dir, [*rows, *rows[:20]]), long_session).collect()
    expected = {(" > ".join(map(str, p)), len(p), n) for p, n in held.items() if n >= 5}
    assert len(found) == len(expected) > 20 and {tuple(r) for r in found} == expected


def test_property_history(spark):
    at = lambda day: dt.datetime(2015, 6, day)
    rows = [(1, 5, "a"), (1, 5, "b"), (2, 5, "b"), (2, 5, "b"), (3, 5, None), (3, 5, "z"), (4, 5, None), (5, 5, "b"), (6, 5, "B"), (1, 6, "")]
    snapshots = spark.createDataFrame([(at(d), item, "x", v) for d, item, v in rows], "snapshot_timestamp timestamp, item_id long, property_name string, property_value string")
    found = {(r.item_id, r.property_value, r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshot_count) for r in property_history(snapshots).collect()}
    assert found == {(5, "b", 1, 3, 2), (5, None, 3, 5, 2), (5, "b", 5, 6, 1), (5, "B", 6, None, 1), (6, "", 1, None, 1)}


@pytest.mark.parametrize("per_task", [2, 1000])
def test_items_bought_together_match_brute_force(spark, scratch_dir, per_task):
    pick = random.Random(3)
    orders = {(v, t): {pick.randrange(12) for _ in range(pick.choice([1, 2, 3, 9]))} for v in range(4) for t in range(8)}
    bought = [(MONDAY, v, "transaction", item, t) for (v, t), own in orders.items() for item in own]
    others = [(MONDAY, 9, "Transaction", 1, 1), (MONDAY, 9, "transaction", None, 1), (MONDAY, 9, "transaction", 1, None), (MONDAY, 9, "view", 2, 1)]
    folder = folder_of(spark, scratch_dir, [*bought, *bought[:9], *others])
    single = Counter(item for own in orders.values() for item in own)
    pairs = Counter((a, b) for own in orders.values() for a in own for b in own if a < b)
    found = {(r.item_id, r.other_item_id): r for r in B.items_bought_together(spark, folder, per_task).collect()}
    assert {pair: r.order_count for pair, r in found.items()} == pairs and len(pairs) > 20
    for (a, b), r in found.items():
        assert (r.item_order_count, r.other_item_order_count) == (single[a], single[b])
        assert r.lift == pytest.approx(pairs[a, b] * len(orders) / (single[a] * single[b]))


def test_visitors_over_any_period(spark, sf001):
    days = defaultdict(set)
    for r in models(spark, sf001).daily_events.select("event_date", "visitor_id").distinct().collect():
        days[r.event_date.date()].add(r.visitor_id)
    found = {(r.period_start, r.period_end): r for r in B.visitors_over_any_period(spark, sf001).collect()}
    assert found.keys() == {(a, b) for a in days for b in days if a <= b}
    for start in days:
        seen = set()
        for end in sorted(d for d in days if d >= start):
            seen |= days[end]
            row = found[start, end]
            assert row.visitors == pytest.approx(len(seen), rel=0.05)
            assert row.returning_visitors == pytest.approx(len(days[start] & days[end]), abs=0.05 * len(days[start] | days[end]))


def test_cohorts(spark, scratch_dir):
    week = 7 * DAY
    active = {1: [0, 0, 3], 2: [0], 3: [1, 3], 4: [4]}
    rows = [(MONDAY + w * week + (week - 1 if v == 2 else 0), v, "view", None, None) for v, weeks in active.items() for w in weeks]
    found = B.visitor_retention_cohorts(spark, folder_of(spark, scratch_dir, rows)).collect()
    monday = lambda w: dt.date(2015, 6, 1) + dt.timedelta(weeks=w)
    returned = {(0, 0): 2, (0, 3): 1, (1, 0): 1, (1, 2): 1, (4, 0): 1}
    sizes = {0: 2, 1: 1, 4: 1}
    expected = {(monday(c), w, sizes[c], returned.get((c, w), 0), returned.get((c, w), 0) / sizes[c]) for c in sizes for w in range(5 - c)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_events_no_rows(spark, scratch_dir):
    empty = folder_of(spark, scratch_dir, [])
    for job in (B.next_item_recommendations, B.frequent_session_paths, B.items_bought_together, B.visitors_over_any_period, B.visitor_retention_cohorts, B.cart_abandonment_risk, warehouse_jobs.repair_event_log):
        assert job(spark, empty).count() == 0


def test_cart_risk_uses_nothing_after_the_first_cart(spark, scratch_dir):
    minute, august = 60_000, 1_438_387_200_000
    rows = []

    def session(visitor, start, views, bought):
        steps = ["view"] * views + ["addtocart"] + (["transaction"] if bought else ["view"] * 5)
        rows.extend((start + i * minute, visitor, step, 7, None) for i, step in enumerate(steps))

    for i in range(200):  # those who look for longer mostly buy
        session(i, MONDAY + i * DAY // 10, 1, bought=i % 10 == 0)
        session(1000 + i, MONDAY + i * DAY // 10, 6, bought=i % 10 != 0)
    for visitor, views, bought in ((5001, 1, True), (5002, 1, False), (5003, 6, True), (5004, 6, False)):
        session(visitor, august + DAY, views, bought)
    session(6001, august - minute, 1, True)  # neither over before the cutoff nor started after it
    found = {r.visitor_id: r for r in B.cart_abandonment_risk(spark, folder_of(spark, scratch_dir, rows)).collect()}
    assert {v: r.abandoned for v, r in found.items()} == {5001: False, 5002: True, 5003: False, 5004: True}
    risk = {v: r.abandonment_risk for v, r in found.items()}
    assert risk[5001] == risk[5002] == pytest.approx((180 + 25) / 250) and risk[5003] == risk[5004] == pytest.approx((20 + 25) / 250)
    assert found[5003].cart_added_at.timestamp() * 1000 == august + DAY + 6 * minute
    errors = spark.table("cart_risk_error").first()
    assert errors.constant_error == pytest.approx(0.25) and errors.model_error > 0
    assert spark.table(B.RISK_MODEL_TABLE).count() == 3


def test_cart_risk_error_on_sample(spark, data_root):
    scored = B.cart_abandonment_risk(spark, f"{data_root}/sf0.1")
    assert scored.select("abandonment_risk").distinct().count() > 1
    errors = spark.table("cart_risk_error").first()
    assert errors.model_error <= 1.05 * errors.constant_error


def test_repaired_events(spark):
    rows = [
        (1, 1, "view", 5, None),
        (1, 1, " View\t", 5, None),
        (1, 1, "VIEW ", 5, None),
        (2, 1, "vіew", 5, None),  # a letter that only looks alike
        (2, 1, " removefromcart", 5, None),
        (3, 1, "AddToCart", None, 9),
        (3, 1, "add tocart", 5, 9),
        (4, 2, None, 5, None),
    ]
    found = repaired_events(spark.createDataFrame(rows, EVENTS))
    assert {tuple(r) for r in found.collect()} == {
        (1, 1, "view", 5, None, 3, False),
        (2, 1, "vіew", 5, None, 1, True),
        (2, 1, " removefromcart", 5, None, 1, True),
        (3, 1, "addtocart", None, 9, 1, True),
        (3, 1, "add tocart", 5, 9, 1, True),
        (4, 2, None, 5, None, 1, True),
    }
    again = repaired_events(found.drop("raw_row_count", "quarantined"))
    assert again.drop("raw_row_count").exceptAll(found.drop("raw_row_count")).isEmpty() and again.count() == found.count()


def test_clean_events_pass_all_checks(spark, odd_dir):
    repaired = warehouse_jobs.repair_event_log(spark, odd_dir)
    assert repaired.agg(F.sum("raw_row_count")).first()[0] == read_events(spark, odd_dir).count()
    clean, apart = spark.table(warehouse_jobs.REPAIRED_TABLE), spark.table(warehouse_jobs.QUARANTINE_TABLE)
    assert clean.count() + apart.count() == repaired.count() and apart.count() > 0
    m = Models(spark, RawTables(events=clean, category_tree=None, item_properties=None))
    for name in ("stage_events", "sessionize_events", "event_facts", "session_facts"):
        rows, (filled, unique) = getattr(m, name), DECLARED_CHECKS[name]
        nulls = rows.agg(F.count("*").alias("n"), *(F.count(c).alias(c) for c in filled), *(F.count_distinct(c).alias(f"unique_{c}") for c in unique))
        assert len(set(nulls.first())) == 1, name


@pytest.mark.parametrize("cuts", [[1.0], [0.3, 0.35, 1.0]])
def test_session_updates_equal_a_full_build(spark, odd_dir, scratch_dir, cuts):
    events = spark.createDataFrame(read_events(spark, odd_dir).where("visitorid % 7 < 2").collect(), EVENTS)
    share = F.pmod(F.xxhash64(*events.columns), F.lit(1000)) / 1000
    for i, (low, high) in enumerate(zip([0.0, *cuts], cuts)):
        batch = events.where((share >= low) & (share < high))
        merge_events(spark, scratch_dir, f"batch {i}", batch, buckets=4)
        merge_events(spark, scratch_dir, f"batch {i}", batch)  # it runs again after a stop
    merge_events(spark, scratch_dir, "nothing new", events.limit(0))
    found, expected = stored_sessions(spark, scratch_dir), session_facts(sessionize(stage_events(events)))
    assert found.dtypes == expected.dtypes and found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()


def test_stored_sessions_have_no_hashed_keys(spark, scratch_dir):
    merge_events(spark, scratch_dir, "a", spark.createDataFrame([(MONDAY, 1, "view", 2, None)], EVENTS), buckets=2)
    assert "session_id" not in spark.read.parquet(f"{scratch_dir}/sessions/*").columns
    assert "session_id" in stored_sessions(spark, scratch_dir).columns


def test_batch_that_stopped_can_run_again(spark, scratch_dir, monkeypatch):
    import clickmart.plans.session_updates as updates

    rows = [(MONDAY + i * DAY, i % 3, "view", i, None) for i in range(12)]
    merge_events(spark, scratch_dir, "a", spark.createDataFrame(rows[:6], EVENTS), buckets=2)
    before = {tuple(r) for r in stored_sessions(spark, scratch_dir).collect()}
    with monkeypatch.context() as broken:
        broken.setattr(updates, "session_facts", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_events(spark, scratch_dir, "b", spark.createDataFrame(rows[6:], EVENTS))
    assert {tuple(r) for r in stored_sessions(spark, scratch_dir).collect()} == before
    merge_events(spark, scratch_dir, "b", spark.createDataFrame(rows[6:], EVENTS))
    assert stored_sessions(spark, scratch_dir).agg(F.sum("event_count")).first()[0] == 12


def test_replaced_table_is_never_dropped(spark, monkeypatch):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS published")
    publish_table(spark.range(3), "published.numbers")  # a column that can't be null
    monkeypatch.setattr(type(spark.catalog), "createTable", lambda *a, **k: pytest.fail("the table was created again"))
    publish_table(spark.range(5), "published.numbers")
    assert spark.table("published.numbers").count() == 5
