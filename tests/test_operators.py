"""Reshaping, column functions, dimensions and checks on small hand-made tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.functions import numeric as N
from clickmart.functions import urls as U
from clickmart.functions.keys import surrogate_key
from clickmart.operators import quality as Q
from clickmart.operators.calendar import date_dimension, date_spine, generate_series
from clickmart.operators.items import item_attributes, latest_item_properties


def test_surrogate_key_known_values(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "column_1 string, column_2 string, column_3 string")
    keys = [r.k for r in surrogate_key(df, ["column_1", "column_2", "column_3"], "k").collect()]
    assert keys == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_latest_properties_rules(spark):
    t0 = dt.datetime(2015, 6, 2)
    t1 = dt.datetime(2015, 6, 2, 0, 0, 1)
    rows = [
        (t0, 10, "categoryid", "2"), (t1, 10, "categoryid", "3"), (t0, 10, "available", "1"),
        (t0, 11, "categoryid", "9"), (t0, 11, "categoryid", "10"), (t0, 11, "available", "0"),
        (t0, 20, "colour", "red"), (t0, 20, "Available", "1"),
        (t0, 21, "available", "1"), (t0, 21, "available", None),
    ]
    staged = spark.createDataFrame(rows, "snapshot_timestamp timestamp, item_id long, property_name string, property_value string")
    attrs = {r.item_id: r for r in item_attributes(latest_item_properties(staged)).collect()}
    assert (attrs[10].category_id, attrs[10].is_available) == (3, True)
    assert (attrs[11].category_id, attrs[11].is_available) == (9, False)  # '9' beats '10' as text
    assert 20 not in attrs
    assert attrs[21].is_available is None and attrs[21].available_updated_at == t0  # null wins a tie


def test_non_numeric_category_fails(spark):
    staged = spark.createDataFrame(
        [(dt.datetime(2015, 6, 2), 1, "categoryid", "x1")],
        "snapshot_timestamp timestamp, item_id long, property_name string, property_value string",
    )
    with pytest.raises(Exception):
        item_attributes(latest_item_properties(staged)).collect()


def test_calendar(spark):
    cal = date_dimension(spark)
    assert cal.count() == 365
    jan1 = cal.filter(F.col("date") == dt.date(2015, 1, 1)).first()
    assert (jan1.date_id, jan1.day_of_week_number, jan1.day_name, jan1.week_start_date) == (
        20150101, 4, "Thursday", dt.date(2014, 12, 29))
    assert (jan1.week_of_year, jan1.month_name, jan1.quarter_name, jan1.is_weekend) == (1, "January", "Q1", False)
    assert cal.select("week_start_date").distinct().count() == 53
    for r in cal.collect():
        d, quarter = r.date, (r.date.month + 2) // 3
        assert (r.date_id, r.day_name, r.month_name) == (int(d.strftime("%Y%m%d")), d.strftime("%A"), d.strftime("%B"))
        assert (r.day_of_month, r.day_of_year, r.month_number, r.year) == (d.day, d.timetuple().tm_yday, d.month, d.year)
        assert (r.week_of_year, r.day_of_week_number, r.is_weekend) == (*d.isocalendar()[1:], d.isoweekday() > 5)
        assert (r.quarter_number, r.quarter_name, r.quarter_start_date) == (quarter, f"Q{quarter}", dt.date(d.year, 3 * quarter - 2, 1))
        assert (r.week_start_date, r.month_start_date, r.year_start_date) == (
            d - dt.timedelta(days=d.weekday()), d.replace(day=1), d.replace(month=1, day=1))
    assert [r[0] for r in date_spine(spark, "day", "2018-01-01", "2018-01-10").collect()][-1] == dt.date(2018, 1, 9)
    assert date_spine(spark, "month", "2018-01-31", "2018-03-01").count() == 2
    assert [r[0] for r in generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        generate_series(spark, 0)


def test_numeric_functions(spark):
    df = spark.createDataFrame([(None, None, 2), (None, None, None), (6, 0, 1), (10, 5, 1)], "a int, b int, c int")
    rows = df.select(
        N.safe_add(["a", "b", "c"]).alias("s"), N.safe_subtract(["a", "b", "c"]).alias("d"),
        N.safe_divide("a", "b").alias("q"),
    ).collect()
    assert [(r.s, r.d, r.q) for r in rows] == [(2, -2, None), (0, 0, None), (7, 5, None), (16, 4, 2.0)]
    buckets = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,), (600000.0,)], "x double")
    got = [r.b for r in buckets.select(N.width_bucket("x", 200000, 600000, 4).alias("b")).collect()]
    assert got == [0, 3, 5, 5]
    pts = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = pts.select(N.haversine_distance("a", "b", "c", "d", "km").alias("km"), N.haversine_distance("a", "b", "c", "d").alias("mi")).first()
    assert (round(r.km), round(r.mi)) == (430, 267)


def test_url_functions(spark):
    urls = [
        ("https://www.example.com/a/b/?utm_medium=x&page=2", "www.example.com", "a/b/", "2"),
        ("android-app://com.example.app", "com.example.app", "/com.example.app", None),
        ("example.com:8080?page=", "example.com:8080", "", None),
        ("http://example.com/path#frag?ref=z", "example.com", "path#frag", None),
        ("nohost", "nohost", "nohost", None),
    ]
    df = spark.createDataFrame([(u,) for u, *_ in urls], "url string")
    got = df.select(U.url_host("url").alias("h"), U.url_path("url").alias("p"), U.url_parameter("url", "page").alias("g")).collect()
    assert [(r.h, r.p, r.g) for r in got] == [(h, p, g) for _, h, p, g in urls]
    xref = spark.createDataFrame([("a?xref=1&ref=2",)], "url string").select(U.url_parameter("url", "ref").alias("r"))
    assert xref.first().r == "1"  # plain substring match


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (2, None, 7), (3, "", None)], "k int, s string, n int")
    assert Q.check_not_null(df, "s").count() == 1
    assert [tuple(r) for r in Q.check_unique(df, "k").collect()] == [(1, 2)]
    assert Q.check_unique_combination(df, ["k", "s"]).count() == 1
    assert Q.check_expression(df, "n > 5").count() == 1  # the null passes
    assert Q.check_accepted_range(df, "n", 6, 6).count() == 2
    assert Q.check_not_empty_string(df, "s").count() == 1
    assert Q.check_at_least_one(df, "s", ["k"]).count() == 1  # k=2 holds only nulls
    assert Q.check_not_constant(df, "s", ["k"]).count() == 2  # k=1 and k=3; all-null k=2 passes
    assert Q.check_not_null_proportion(df, "n", 0.5, 1.0, ["k"]).count() == 1
    parents = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    children = spark.createDataFrame([(1,), (2,), (4,)], "id int")
    assert Q.check_relationships(children, "id", parents, "id").count() == 1
    assert Q.check_relationships(children, "id", parents, "id", from_condition="id <> 4").count() == 0
    a = spark.createDataFrame([("1", 0.12345678)], "id string, x double")
    b = spark.createDataFrame([("1", 0.12345679)], "id string, x double")
    assert Q.check_equality(a, b, precision=4).count() == 0
    assert Q.check_equality(a, b, precision=8).count() == 2


@pytest.mark.parametrize("bucket", [None, "bucketed"])
def test_ordered_checks_with_and_without_buckets(spark, bucket):
    seq = spark.createDataFrame([("s", v) for v in [1, 2, 3, 5, 6, 9, 10]] + [("t", 1), ("t", 3)], "g string, v long")
    b = F.floor(F.col("v") / 2) if bucket else None
    bad = Q.check_sequential_values(seq, "v", 1, group_by=["g"], bucket=b)
    assert sorted((r.g, r.v, r.previous_v) for r in bad.collect()) == [("s", 5, 3), ("s", 9, 6), ("t", 3, 1)]
    ranges = spark.createDataFrame(
        [(1, 0, 2), (1, 2, 4), (1, 5, 5), (1, 7, 9), (1, 8, 10), (2, 1, None)],
        "k int, lo int, hi int",
    )
    rb = F.floor(F.col("lo") / 3) if bucket else None
    viol = Q.check_exclusive_ranges(ranges, "lo", "hi", ["k"], gaps="allowed", bucket=rb)
    assert sorted((r.k, r.lo) for r in viol.collect()) == [(1, 5), (1, 7), (2, 1)]


def test_rowcount_checks(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "g string")
    b = spark.createDataFrame([("x",), ("z",)], "g string")
    eq = {r.g: (r.count_a, r.count_b, r.diff_count) for r in Q.check_equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {"x": (2, 1, 1), "y": (1, None, None), "z": (None, 1, None)}
    fewer = {r.g: r.row_count_delta for r in Q.check_fewer_rows_than(a, b, ["g"]).collect()}
    assert fewer == {"x": 1}
    assert Q.check_cardinality_equality(a, "g", b, "g").count() == 4
