"""Models and reports over a small made-up shop, with the expected rows written out.

Visitor 1 looks at item 10 twice, puts it in the cart and buys it; an hour later they
look at item 20.  Visitor 2 looks at item 20, puts it in the cart and leaves.
"""

import datetime as dt

import pytest
from clickmart.operators.calendar import date_spine
from clickmart.plans import check_jobs, model_jobs, report_jobs, utility_jobs, warehouse_jobs
from clickmart.sources.csv import read_item_properties_csv, write_csv
from clickmart.sources.publish import publish_table

START = 1_433_160_000_000  # 2015-06-01 12:00 UTC
MINUTE = 60_000

EVENTS = [
    (START, 1, "view", 10, None),
    (START + MINUTE, 1, "view", 10, None),
    (START + 2 * MINUTE, 1, "addtocart", 10, None),
    (START + 5 * MINUTE, 1, "transaction", 10, 7),
    (START + 65 * MINUTE, 1, "view", 20, None),
    (START, 2, "view", 20, None),
    (START + 4 * MINUTE, 2, "addtocart", 20, None),
    (START + 5 * MINUTE, 2, "view", None, None),
]
TREE = [(1, None), (2, 1), (3, 2), (4, 99)]
SNAPSHOTS = [(START, 10, "categoryid", "3"), (START, 10, "available", "1"), (START, 20, "categoryid", "1"), (START, 30, "888", "x")]


@pytest.fixture()
def shop(spark, scratch_dir):
    snapshot = "timestamp long, itemid long, property string, value string"
    tables = {
        "site_events": (EVENTS, "timestamp long, visitorid long, event string, itemid long, transactionid long"),
        "category_tree": (TREE, "categoryid long, parentid long"),
        "item_properties_part1": (SNAPSHOTS[:2], snapshot),
        "item_properties_part2": (SNAPSHOTS[2:], snapshot),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_sessions(spark, shop):
    facts = model_jobs.session_facts(spark, shop)
    assert rows(facts, "visitor_id", "event_count", "session_duration_seconds", "view_count", "first_event_type", "last_event_type") == [
        (1, 1, 0, 1, "view", "view"),
        (1, 4, 300, 2, "view", "transaction"),
        (2, 3, 300, 2, "view", "view"),
    ]


def test_items_and_categories(spark, shop):
    assert rows(model_jobs.item_dimension(spark, shop).where("item_id is not null"), "item_id", "category_id", "is_available") == [
        (10, 3, True),
        (20, 1, None),
        (30, None, None),
    ]
    enriched = model_jobs.events_enriched(spark, shop)
    assert rows(enriched.distinct(), "item_id", "root_category_id", "category_path")[0] == (10, 1, "1 > 2 > 3")
    assert enriched.count() == len(EVENTS)
    assert check_jobs.unreachable_categories(spark, shop).count() == 1


def test_event_metrics_by_category(spark, shop):
    report = report_jobs.event_kpis_by_root_category(spark, shop)
    assert rows(report, "root_category_id", "total_events", "unique_event_visitors", "unique_event_items") == [(1, 7, 2, 2), (None, 1, 1, 0)]


def test_funnel_by_category(spark, shop):
    report = report_jobs.funnel_step_conversion_by_category(spark, shop)
    assert rows(report, *report.columns) == [(1, 3, 2, 1, 2 / 3, 1 / 3), (None, 1, 0, 0, 0.0, 0.0)]


def test_category_at_the_time_of_the_event(spark, shop):
    """Item 10 moves from category 3 to 2, then loses its category; the greater text wins an instant."""
    moves = [(1 * MINUTE, "1"), (1 * MINUTE, "2"), (3 * MINUTE, None), (90 * MINUTE, "1")]
    spark.createDataFrame(
        [(START + after, 10, "categoryid", value) for after, value in moves], "timestamp long, itemid long, property string, value string"
    ).write.mode("append").parquet(f"{shop}/item_properties_part2.parquet")
    history = report_jobs.item_category_history(spark, shop)
    found = history.selectExpr("visitor_id", "unix_millis(event_timestamp) - %d as ms" % START, "item_id", "category_id", "root_category_id",
                               "unix_millis(category_snapshot_at) - %d as since" % START)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == [
        (1, 0, 10, 3, 1, 0),
        (1, MINUTE, 10, 2, 1, MINUTE),
        (1, 2 * MINUTE, 10, 2, 1, MINUTE),
        (1, 5 * MINUTE, 10, None, None, 3 * MINUTE),
        (1, 65 * MINUTE, 20, 1, 1, 0),  # carried over an hour
        (2, 0, 20, 1, 1, 0),
        (2, 4 * MINUTE, 20, 1, 1, 0),
        (2, 5 * MINUTE, None, None, None, None),
    ]
    assert rows(spark.table("event_kpis_by_past_category"), "category_id", "total_events")[:2] == [(1, 3), (2, 2)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_move_the_events_once(spark, shop):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        daily = plan_of(report_jobs.daily_event_kpis(spark, shop))
        sessionized = plan_of(model_jobs.sessionize_events(spark, shop))
        enriched = plan_of(model_jobs.events_enriched(spark, shop))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert daily.count("FileScan") == 1
    assert sessionized.count("_transaction#") and sum("Sort [" in line and "_transaction#" in line for line in sessionized.splitlines()) == 1
    assert sum("Exchange" in line and "_key#" in line for line in enriched.splitlines()) == 1
    assert not any("Exchange" in line and ("event_id" in line or "session_id" in line) for line in enriched.splitlines())


def test_session_report(spark, shop):
    (day,) = [r.asDict() for r in report_jobs.daily_session_kpis(spark, shop).collect()]
    assert day["session_conversion_rate"] == pytest.approx(1 / 3)
    assert day["cart_abandonment_rate"] == pytest.approx(1 / 2)


def test_property_profile_by_any_number_of_tasks(spark, shop):
    whole, dealt = (utility_jobs.property_name_profile(spark, shop, per_task).collect() for per_task in (1000, 1))
    assert sorted(whole) == sorted(dealt) and whole


def test_approximate_visitors_are_close(spark, sf01):
    exact = {}
    for r in model_jobs.stage_events(spark, sf01).selectExpr("date(event_timestamp) d", "visitor_id").distinct().collect():
        exact[r.d] = exact.get(r.d, 0) + 1
    found = [(r.event_date, r.unique_event_visitors_approx) for r in report_jobs.approx_daily_unique_visitors(spark, sf01).collect()]
    assert len(found) == len(exact)
    assert all(abs(n - exact[day]) <= max(2, 0.05 * exact[day]) for day, n in found)


def test_missing_column_is_reported(spark, shop, scratch_dir):
    spark.createDataFrame([(START, 30, "x")], "timestamp long, itemid long, value string").write.mode("overwrite").parquet(
        f"{shop}/item_properties_part2.parquet"
    )
    report = {(r.dataset, r.column_name): (r.is_missing, r.null_count) for r in warehouse_jobs.validate_raw_contracts(spark, shop).collect()}
    assert report["item_properties", "property"] == (True, None)
    assert report["events", "event"] == (False, 0)


def test_quoted_text_is_read_exactly(spark, scratch_dir):
    texts = ['say ""hi""', "back\\\\slash", " padded ", ""]
    with open(f"{scratch_dir}/hand.csv", "w") as out:
        out.write("timestamp,itemid,property,value\n" + "".join(f'1,{i},p,"{text}"\n' for i, text in enumerate(texts)) + "1,9,p,\n")
    read = read_item_properties_csv(spark, [f"{scratch_dir}/hand.csv"])
    found = {r.itemid: r.value for r in read.collect()}
    assert found == {0: 'say "hi"', 1: "back\\\\slash", 2: " padded ", 3: "", 9: None}
    write_csv(read, f"{scratch_dir}/again.csv")
    assert {r.itemid: r.value for r in read_item_properties_csv(spark, [f"{scratch_dir}/again.csv"]).collect()} == found


def test_tables_are_replaced_in_a_new_catalog(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS shelf")
    publish_table(spark.range(3), "shelf.numbers")
    publish_table(spark.table("shelf.numbers").where("id > 0"), "shelf.numbers")  # reads what it replaces
    assert spark.table("shelf.numbers").count() == 2
    spark.sql("DROP TABLE shelf.numbers")  # as a new session, which knows no tables but finds the folders
    publish_table(spark.range(5), "shelf.numbers")
    assert spark.table("shelf.numbers").count() == 5


def test_hourly_spine_starts_where_it_should(spark):
    first = date_spine(spark, "hour", dt.datetime(2015, 6, 1), dt.datetime(2015, 6, 2)).selectExpr("min(string(date_hour))").first()[0]
    assert first == "2015-06-01 00:00:00"
