"""Data-quality checks.  Each returns the rows that violate it; no rows means pass.

The row-count comparisons (:func:`check_equal_rowcount`,
:func:`check_fewer_rows_than`) instead return every group with its delta and
pass when all deltas are 0.  Every check is one filter, aggregate or join, so
it runs at the scale of the table it checks; none collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _expr(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.expr(value)
    return F.lit(value)


def _where(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    return df.filter(_expr(where) if isinstance(where, (str, Column)) else where)


# -- contracts -----------------------------------------------------------------


def contract_report(df: DataFrame, dataset: str, required: Sequence[str]) -> DataFrame:
    """One row per required column: is it missing, and how many nulls it holds.

    Extra columns are fine.  The null counts of all present columns come from
    one aggregation, a single pass over the data.
    """
    spark = df.sparkSession
    present = [c for c in required if c in df.columns]
    schema = "dataset string, column_name string, is_missing boolean, null_count bigint"
    if present:
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in present])
        stacked = counts.unpivot([], present, "column_name", "null_count").select(
            F.lit(dataset).alias("dataset"),
            "column_name",
            F.lit(False).alias("is_missing"),
            F.col("null_count").cast("bigint"),
        )
    else:
        stacked = spark.createDataFrame([], schema)
    missing = [c for c in required if c not in df.columns]
    if missing:
        stacked = stacked.unionByName(
            spark.createDataFrame([(dataset, c, True, None) for c in sorted(missing)], schema)
        )
    return stacked


# -- column checks -------------------------------------------------------------


def check_not_null(df: DataFrame, column: str, where=None) -> DataFrame:
    return _where(df, where).filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, where=None) -> DataFrame:
    """Non-null values that occur more than once, with their counts."""
    return (
        _where(df, where)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str], where=None) -> DataFrame:
    """Key tuples that repeat; nulls group together."""
    return (
        _where(df, where)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_expression(df: DataFrame, expression: Column | str, where=None) -> DataFrame:
    """Rows where the predicate is false; a null result passes."""
    return _where(df, where).filter(~F.coalesce(_expr(expression), F.lit(True)))


def check_accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True, where=None
) -> DataFrame:
    """Rows outside the optional bounds (values or SQL expressions); null passes."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    c = F.col(column)
    bad = []
    if min_value is not None:
        lo = _expr(min_value)
        bad.append(c < lo if inclusive else c <= lo)
    if max_value is not None:
        hi = _expr(max_value)
        bad.append(c > hi if inclusive else c >= hi)
    cond = reduce(lambda a, b: a | b, bad)
    return _where(df, where).filter(F.coalesce(cond, F.lit(False)))


def check_accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """Distinct non-null values outside the list, with their row counts."""
    return (
        _where(df, where)
        .filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """Distinct values found in a forbidden list."""
    return _where(df, where).filter(F.col(column).isin(list(values))).select(column).distinct()


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True, where=None) -> DataFrame:
    """Rows whose value is the empty string (after trimming spaces if asked); null passes."""
    c = F.col(column)
    value = F.trim(c) if trim_whitespace else c
    return _where(df, where).filter(value == F.lit(""))


def check_at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups with no non-null value, with their row counts.  Ungrouped, an
    empty table also fails."""
    data = _where(df, where)
    aggs = [F.count(column).alias("non_null_count"), F.count(F.lit(1)).alias("row_count")]
    counts = data.groupBy(*group_by).agg(*aggs) if group_by else data.agg(*aggs)
    return counts.filter(F.col("non_null_count") == 0)


def check_not_constant(df: DataFrame, column: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups whose non-null values are all equal (exactly one distinct value),
    with that value.  Groups holding only nulls pass."""
    data = _where(df, where)
    aggs = [F.count_distinct(column).alias("distinct_values"), F.min(column).alias(column)]
    counts = data.groupBy(*group_by).agg(*aggs) if group_by else data.agg(*aggs)
    return counts.filter(F.col("distinct_values") == 1)


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: Sequence[str] = (), where=None
) -> DataFrame:
    """Groups whose share of non-null values lies outside the inclusive bounds."""
    data = _where(df, where)
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double")).alias(
        "not_null_proportion"
    )
    shares = data.groupBy(*group_by).agg(share) if group_by else data.agg(share)
    p = F.col("not_null_proportion")
    return shares.filter((p < F.lit(float(at_least))) | (p > F.lit(float(at_most))))


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    ignore_time_component: bool = False,
    group_by: Sequence[str] = (),
    as_of=None,
    where=None,
) -> DataFrame:
    """Groups whose newest ``field`` is null or older than ``as_of`` minus the interval.

    ``as_of`` defaults to the current time; pass it for repeatable results.
    """
    data = _where(df, where)
    newest = F.max(F.col(field)).alias("most_recent")
    latest = data.groupBy(*group_by).agg(newest) if group_by else data.agg(newest)
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-int(interval)), now)
    recent = F.col("most_recent")
    if ignore_time_component:
        threshold = F.to_date(threshold)
        recent = F.to_date(recent)
    return latest.filter(recent.isNull() | (recent < threshold))


# -- relationships and comparisons --------------------------------------------------


def check_relationships(
    df: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
) -> DataFrame:
    """Child rows whose non-null key has no parent, after filtering each side."""
    child = _where(df, from_condition).filter(F.col(column).isNotNull())
    parent = _where(to, to_condition).select(F.col(field).alias("_parent_key")).distinct()
    return child.join(parent, F.col(column) == F.col("_parent_key"), "left_anti")


def _round_floats(df: DataFrame, precision: int | None) -> DataFrame:
    if not precision:
        return df
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            cols.append(F.round(F.col(f"`{f.name}`"), precision).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def check_equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Rows in one relation but not the other, as sets, tagged ``which_diff``.

    Columns must match unless ``compare_columns`` or ``exclude_columns``
    pick them (not both).  ``precision`` rounds floating and decimal columns.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        excluded = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in excluded]
        b_cols = [c for c in b.columns if c.lower() not in excluded]
        if sorted(c.lower() for c in cols) != sorted(c.lower() for c in b_cols):
            raise ValueError("relations have different columns; pass compare_columns")
    left = _round_floats(a.select(*cols), precision)
    right = _round_floats(b.select(*cols), precision)
    return left.subtract(right).withColumn("which_diff", F.lit("a_minus_b")).unionByName(
        right.subtract(left).withColumn("which_diff", F.lit("b_minus_a"))
    )


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs present on one side only."""
    left = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    right = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return left.subtract(right).unionByName(right.subtract(left))


def _grouped_counts(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    if group_by:
        return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _side_by_side(a: DataFrame, b: DataFrame, group_by: Sequence[str], full: bool) -> DataFrame:
    ca = _grouped_counts(a, group_by, "count_a")
    cb = _grouped_counts(b, group_by, "count_b")
    if not group_by:
        # Two one-row aggregates: fold them instead of joining.
        return ca.unionByName(cb, allowMissingColumns=True).agg(
            F.max("count_a").alias("count_a"), F.max("count_b").alias("count_b")
        )
    stacked = ca.unionByName(cb, allowMissingColumns=True)
    folded = stacked.groupBy(*group_by).agg(
        F.max("count_a").alias("count_a"), F.max("count_b").alias("count_b")
    )
    if not full:
        folded = folded.filter(F.col("count_a").isNotNull() & F.col("count_b").isNotNull())
    return folded


def check_equal_rowcount(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = (), missing_as_zero: bool = False
) -> DataFrame:
    """Per group, both row counts and their absolute difference.

    A group present on one side only has a null difference (and so passes)
    unless ``missing_as_zero`` reads its missing count as 0.
    """
    counts = _side_by_side(a, b, group_by, full=True)
    if missing_as_zero:
        counts = counts.select(
            *group_by,
            F.coalesce("count_a", F.lit(0)).alias("count_a"),
            F.coalesce("count_b", F.lit(0)).alias("count_b"),
        )
    return counts.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Per group on both sides, ``row_count_delta``: the excess of a over b,
    1 when equal, 0 when a is smaller.  Passes when every delta is 0."""
    counts = _side_by_side(a, b, group_by, full=False)
    ca, cb = F.col("count_a"), F.col("count_b")
    delta = F.when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).otherwise(F.lit(0))
    return counts.select(*group_by, delta.cast("bigint").alias("row_count_delta"))


# -- ordered checks -----------------------------------------------------------------


def with_neighbour(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    direction: str = "prev",
    bucket: Column | None = None,
    keys_filled: bool = False,
) -> DataFrame:
    """Add the previous (or next) row's ``carry`` columns in ``order`` within each partition.

    Adds ``_prev_<c>`` / ``_next_<c>`` and ``_has_prev`` / ``_has_next``.
    ``order`` sorts ascending with nulls last and should be total.

    Without ``bucket`` this is a plain ``lag``/``lead`` window, so one
    partition key is one task.  With ``bucket`` (an expression monotone in
    ``order``, such as the value divided by a width) the window runs per
    (partition, bucket), and each bucket's edge row is linked to the
    neighbouring non-empty bucket through a per-bucket summary (one row per
    bucket), so a key holding a large share of the rows is spread over
    many tasks.  With ``keys_filled`` the caller vouches that neither the
    partition columns nor the bucket hold nulls; the rows then keep their
    shuffle for the join with that summary.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction is prev or next")
    fn = F.lag if direction == "prev" else F.lead
    parts = list(partition_by)
    rows = df
    if bucket is not None:
        rows = rows.withColumn("_bucket", bucket)
        parts = parts + ["_bucket"]
    ordering = [F.col(c).asc_nulls_last() for c in order]
    if parts:
        w = Window.partitionBy(*parts).orderBy(*ordering)
    else:
        w = Window.orderBy(*ordering)
    for c in carry:
        rows = rows.withColumn(f"_{direction}_{c}", fn(F.col(c)).over(w))
    rows = rows.withColumn(f"_has_{direction}", fn(F.lit(1)).over(w).isNotNull())
    if bucket is None:
        return rows

    # Edge row of each bucket: its last row (for prev) or first row (for next),
    # as a struct whose order matches the window's (nulls last).
    edge_fields = []
    for c in order:
        edge_fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_o_{c}")]
    edge_fields += [F.col(c).alias(f"_c_{c}") for c in carry]
    edge = F.struct(*edge_fields)
    pick = F.max if direction == "prev" else F.min
    buckets = rows.groupBy(*parts).agg(pick(edge).alias("_edge"))
    wb_order = F.col("_bucket").asc_nulls_last()
    wb = Window.partitionBy(*partition_by).orderBy(wb_order) if partition_by else Window.orderBy(wb_order)
    buckets = buckets.select(*parts, fn(F.col("_edge")).over(wb).alias("_nb"))
    right = buckets.select(*[F.col(p).alias(f"_r_{p}") for p in parts], "_nb")
    same = Column.__eq__ if keys_filled else Column.eqNullSafe
    cond = reduce(lambda a, b: a & b, [same(rows[p], right[f"_r_{p}"]) for p in parts])
    joined = rows.join(right, cond, "left")
    has = F.col(f"_has_{direction}")
    out = joined
    for c in carry:
        name = f"_{direction}_{c}"
        out = out.withColumn(name, F.when(has, F.col(name)).otherwise(F.col(f"_nb._c_{c}")))
    out = out.withColumn(f"_has_{direction}", has | F.col("_nb").isNotNull())
    return out.drop("_nb", "_bucket", *[f"_r_{p}" for p in parts])


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    bucket: Column | None = None,
    keys_filled: bool = False,
) -> DataFrame:
    """Rows whose [lower, upper] range overlaps, or gaps wrongly against, the next one.

    In (lower, upper) order within each partition a row fails when a bound
    is null, when lower < upper does not hold (<= with zero-length ranges
    allowed), when the next row's lower bound is null, or when its upper
    bound compares wrongly with the next lower bound: <= for gaps
    ``allowed``, = for ``not_allowed``, < for ``required``.  The last row
    skips the comparison with a next row.  ``bucket`` (monotone in the lower
    bound) splits large partitions; for it and ``keys_filled`` see
    :func:`with_neighbour`.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be allowed, not_allowed or required")
    lo, hi = F.col(lower), F.col(upper)
    with_next = with_neighbour(df, partition_by, [lower, upper], [lower], "next", bucket, keys_filled)
    nxt = F.col(f"_next_{lower}")
    is_last = ~F.col("_has_next")
    inside = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    to_next = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    ok = (
        lo.isNotNull()
        & hi.isNotNull()
        & F.coalesce(inside, F.lit(False))
        & (is_last | (nxt.isNotNull() & F.coalesce(to_next, F.lit(False))))
    )
    return with_next.filter(~ok).drop(f"_next_{lower}", "_has_next")


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: Sequence[str] = (),
    bucket: Column | None = None,
    keys_filled: bool = False,
) -> DataFrame:
    """Rows whose value is not the previous one plus ``interval`` (of ``datepart``
    for times); the first row of each group passes.  Adds ``previous_<column>``.
    ``bucket`` (monotone in the column) splits large groups; for it and
    ``keys_filled`` see :func:`with_neighbour`."""
    c = F.col(column)
    with_prev = with_neighbour(df, group_by, [column], [column], "prev", bucket, keys_filled)
    prev_name = f"previous_{column}"
    with_prev = with_prev.withColumnRenamed(f"_prev_{column}", prev_name)
    prev = F.col(prev_name)
    expected = (
        F.timestamp_add(datepart.upper(), F.lit(interval), prev) if datepart else prev + F.lit(interval)
    )
    failing = F.col("_has_prev") & ~F.coalesce(c == expected, F.lit(False))
    return with_prev.filter(failing).drop("_has_prev")
