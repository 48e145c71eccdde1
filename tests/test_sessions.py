"""Sessionization and session facts on small hand-made event logs."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickmart.operators.sessions import event_facts, session_facts, sessionize
from clickmart.operators.staging import stage_events
from clickmart.plans import metrics as M
from clickmart.schemas import EVENTS_SCHEMA

BASE = 1433203200000  # 2015-06-02 00:00:00 UTC

# (visitor, offset ms, event, item, transaction) -> expected (session number, sequence, seconds since previous)
EDGE_EVENTS = [
    ((1, 0, "view", 10, None), (1, 1, None)),
    ((1, 2500, "addtocart", 10, None), (1, 2, 3)),  # half a second rounds up
    ((1, 1802500, "transaction", 10, 7), (1, 3, 1800)),  # exactly 30 minutes does not split
    ((1, 1802500, "transaction", 11, 7), (1, 4, 0)),  # tie broken by item
    ((1, 3602501, "view", 11, None), (2, 1, None)),  # one millisecond more splits
    ((2, -1000, "addtocart", 12, None), (1, 1, None)),  # crosses midnight
    ((2, 499, "view", 12, None), (1, 2, 1)),  # 1.499 s rounds down
    ((2, 499, "addtocart", None, None), (1, 3, 0)),  # null item sorts last
    ((3, 0, "transaction", 13, 8), (1, 1, None)),
    ((3, 0, "transaction", 13, 8), (1, 2, 0)),  # exact repeat kept
    ((4, 0, "addtocart", 10, None), (1, 1, None)),
]


def _raw(spark, rows):
    return spark.createDataFrame([(BASE + o, v, e, i, t) for v, o, e, i, t in rows], EVENTS_SCHEMA)


def _md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("slot_ms", [None, 1000, 7])
def test_sessionize_edge_cases(spark, slot_ms):
    staged = stage_events(_raw(spark, [r for r, _ in EDGE_EVENTS]))
    got = sessionize(staged, slot_ms=slot_ms).collect()
    expected = sorted(
        (r[0], BASE + r[1], r[2], r[3], n, seq, secs) for r, (n, seq, secs) in EDGE_EVENTS
    )
    actual = sorted(
        (
            g.visitor_id,
            int(g.event_timestamp.timestamp() * 1000 + 0.5),
            g.event_type,
            g.item_id,
            g.session_number,
            g.event_sequence_number,
            g.seconds_since_previous_event,
        )
        for g in got
    )
    assert actual == expected
    ids = {(g.visitor_id, g.session_number): g.session_id for g in got}
    assert ids[(1, 1)] == "ea66c06c1e1c05fa9f1aa39d98dc5bc1" == _md5("1-1")


def test_session_facts_edge_cases(spark):
    staged = stage_events(_raw(spark, [r for r, _ in EDGE_EVENTS]))
    facts = session_facts(sessionize(staged)).collect()
    by_key = {(f.visitor_id, f.session_started_at.timestamp()): f for f in facts}
    assert len(facts) == 5
    s11 = by_key[(1, BASE / 1000)]
    assert (s11.session_duration_seconds, s11.event_count, s11.view_count, s11.add_to_cart_count) == (1803, 4, 1, 1)
    assert (s11.transaction_count, s11.distinct_item_count, s11.first_event_type, s11.last_event_type) == (
        2,
        2,
        "view",
        "transaction",
    )
    assert (s11.seconds_to_first_view, s11.seconds_to_first_add_to_cart, s11.seconds_to_first_transaction) == (
        0,
        3,
        1803,
    )
    s21 = by_key[(2, (BASE - 1000) / 1000)]
    assert str(s21.session_date) == "2015-06-01"
    assert (s21.session_duration_seconds, s21.event_count, s21.seconds_to_first_view) == (1, 3, 1)
    assert s21.seconds_to_first_transaction is None


def test_metrics_on_edge_cases(spark):
    staged = stage_events(_raw(spark, [r for r, _ in EDGE_EVENTS]))
    sessionized = sessionize(staged)
    facts = {M.EVENTS: event_facts(sessionized), M.SESSIONS: session_facts(sessionized)}
    row = M.query_metrics(facts, M.ALL_METRICS).first().asDict()
    assert [row[m] for m in M.ALL_METRICS[:12]] == [11, 4, 4, 5, 1804, 11, 3, 4, 4, 2, 3, 2]
    assert row["average_events_per_session"] == pytest.approx(2.2)
    assert row["average_session_duration_seconds"] == pytest.approx(360.8)
    assert row["cart_abandonment_rate"] == pytest.approx(2 / 3)


def _brute_force_sessions(rows, gap_ms):
    """Sessions by a plain per-visitor loop: (visitor, session number, ms, item, type, txn, seq)."""
    out = []
    by_visitor = {}
    for r in rows:
        by_visitor.setdefault(r[1], []).append(r)
    for v, evs in by_visitor.items():
        evs.sort(key=lambda r: (r[0], r[3] is None, r[3] or 0, r[2], -1 if r[4] is None else r[4]))
        n, seq, prev = 0, 0, None
        for ms, _, e, i, t in evs:
            if prev is None or ms - prev > gap_ms:
                n, seq = n + 1, 0
            seq += 1
            prev = ms
            out.append((v, n, ms, i, e, t, seq))
    return sorted(out, key=lambda x: tuple((y is None, y if y is not None else 0) for y in x))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_slot_splitting_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        v = rng.choice([1, 2, 3, 9])  # visitor 9 is made the hot one below
        ms = BASE + rng.choice([0, 1800000, 1800001, 500, 1500]) * rng.randint(0, 6) + rng.randint(0, 3) * 999
        rows.append((ms, v, rng.choice(["view", "addtocart", "transaction", " view"]), rng.choice([None, 5, 6]), rng.choice([None, 1])))
    rows += [rows[0], rows[1]]  # exact repeats
    rows += [(BASE + k * 60_000, 9, "view", 5, None) for k in range(300)]
    expected = _brute_force_sessions(rows, 1_800_000)
    staged = stage_events(spark.createDataFrame(rows, EVENTS_SCHEMA))
    for slot_ms in (None, 60_000, 1):
        got = sessionize(staged, slot_ms=slot_ms).select(
            "visitor_id", "session_number", F.unix_millis("event_timestamp").alias("ms"), "item_id", "event_type",
            "transaction_id", "event_sequence_number",
        ).collect()
        actual = sorted((tuple(r) for r in got), key=lambda x: tuple((y is None, y if y is not None else 0) for y in x))
        assert actual == expected, f"slot_ms={slot_ms}"


def test_custom_gap_gives_no_more_sessions(spark, sf001):
    from clickmart.plans.model_jobs import session_facts as facts_job
    from clickmart.plans.model_jobs import sessions_with_custom_gap

    assert sessions_with_custom_gap(spark, sf001).count() <= facts_job(spark, sf001).count()


def test_session_plan_has_no_python_and_one_event_sort(spark, sf001, capsys):
    from clickmart.plans.model_jobs import models

    models(spark, sf001).session_facts.explain()
    plan = capsys.readouterr().out
    # The row window sorts the events once, by (visitor_id, slot, time, ...).
    assert plan.count("Window [row_number()") == 1
    assert "hashpartitioning(visitor_id" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
