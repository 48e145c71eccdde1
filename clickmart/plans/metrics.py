"""The shared metric layer: twenty named metrics over the two facts.

Every report computes its numbers from these definitions, so "conversion
rate" means the same thing everywhere.  A *simple* metric is one aggregate
over one fact; a *ratio* divides two simple metrics after aggregating, in
double precision, and is null when the denominator is 0.  Distinct counts
and ratios are always recomputed from the fact at the requested grain,
never added up from finer grains.

Event metrics read ``event_facts`` (optionally enriched with the item and
category dimensions); session metrics read ``session_facts``.  The two facts
share only the visitor and time, so a query mixing them aggregates each fact
on its own and joins the results on the shared grouping columns.  Dimensions
that a fact lacks are found and joined by :mod:`clickmart.plans.dimensions`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.config import materialized
from clickmart.plans.dimensions import EVENTS, SESSIONS, reachable_dimensions, with_dimensions


@dataclass(frozen=True)
class Metric:
    name: str
    fact: str
    description: str
    aggregate: Callable[[], Column] | None = None
    numerator: str | None = None
    denominator: str | None = None

    @property
    def is_ratio(self) -> bool:
        return self.numerator is not None


def _simple(name: str, fact: str, description: str, agg: Callable[[], Column]) -> Metric:
    return Metric(name, fact, description, aggregate=agg)


def _ratio(name: str, numerator: str, denominator: str, description: str) -> Metric:
    return Metric(name, SESSIONS, description, numerator=numerator, denominator=denominator)


METRICS: dict[str, Metric] = {
    m.name: m
    for m in [
        _simple("total_events", EVENTS, "Events", lambda: F.count(F.lit(1))),
        _simple(
            "unique_event_visitors", EVENTS, "Distinct visitors", lambda: F.count_distinct("visitor_id")
        ),
        _simple(
            "unique_event_items", EVENTS, "Distinct non-null items", lambda: F.count_distinct("item_id")
        ),
        _simple("total_sessions", SESSIONS, "Sessions", lambda: F.count(F.lit(1))),
        _simple(
            "total_session_duration_seconds",
            SESSIONS,
            "Sum of rounded session durations",
            lambda: F.sum("session_duration_seconds"),
        ),
        _simple("total_session_events", SESSIONS, "Events over sessions", lambda: F.sum("event_count")),
        _simple("total_session_views", SESSIONS, "Views over sessions", lambda: F.sum("view_count")),
        _simple(
            "total_session_add_to_carts",
            SESSIONS,
            "Cart additions over sessions",
            lambda: F.sum("add_to_cart_count"),
        ),
        _simple(
            "total_session_transactions",
            SESSIONS,
            "Transaction events over sessions",
            lambda: F.sum("transaction_count"),
        ),
        _simple(
            "converted_sessions", SESSIONS, "Sessions with a transaction", lambda: F.count_if("has_transaction")
        ),
        _simple(
            "cart_sessions", SESSIONS, "Sessions with a cart addition", lambda: F.count_if("has_add_to_cart")
        ),
        _simple(
            "abandoned_cart_sessions",
            SESSIONS,
            "Sessions with a cart addition and no transaction",
            lambda: F.count_if(F.col("has_add_to_cart") & ~F.col("has_transaction")),
        ),
        _ratio("average_events_per_session", "total_session_events", "total_sessions", "Events per session"),
        _ratio("average_views_per_session", "total_session_views", "total_sessions", "Views per session"),
        _ratio(
            "average_add_to_carts_per_session",
            "total_session_add_to_carts",
            "total_sessions",
            "Cart additions per session",
        ),
        _ratio(
            "average_transactions_per_session",
            "total_session_transactions",
            "total_sessions",
            "Transaction events per session",
        ),
        _ratio(
            "average_session_duration_seconds",
            "total_session_duration_seconds",
            "total_sessions",
            "Mean session duration",
        ),
        _ratio("session_conversion_rate", "converted_sessions", "total_sessions", "Converted share of sessions"),
        _ratio("session_cart_rate", "cart_sessions", "total_sessions", "Cart share of sessions"),
        _ratio("cart_abandonment_rate", "abandoned_cart_sessions", "cart_sessions", "Abandoned share of cart sessions"),
    ]
}

EVENT_METRICS = [n for n, m in METRICS.items() if m.fact == EVENTS]
SESSION_METRICS = [n for n, m in METRICS.items() if m.fact == SESSIONS]
SESSION_SIMPLE_METRICS = [n for n in SESSION_METRICS if not METRICS[n].is_ratio]
SESSION_RATIO_METRICS = [n for n in SESSION_METRICS if METRICS[n].is_ratio]
ALL_METRICS = list(METRICS)


def ratio_column(numerator: Column, denominator: Column) -> Column:
    """Division after aggregation, in double precision; null for a 0 denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _resolve(names: Sequence[str]) -> list[Metric]:
    unknown = [n for n in names if n not in METRICS]
    if unknown:
        raise KeyError(f"unknown metrics: {unknown}")
    return [METRICS[n] for n in names]


def aggregate_fact(
    fact: DataFrame,
    metric_names: Sequence[str],
    group_by: Sequence[str | Column] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Evaluate metrics that all read the same fact, grouped by ``group_by``.

    Simple metrics become one aggregate each (the ratio components are added
    when needed and dropped again); ratios are computed from the aggregates.
    """
    metrics = _resolve(metric_names)
    facts = {m.fact for m in metrics}
    if len(facts) > 1:
        raise ValueError("aggregate_fact takes metrics of one fact; use query_metrics")
    needed: list[str] = []
    for m in metrics:
        for part in ([m.numerator, m.denominator] if m.is_ratio else [m.name]):
            if part not in needed:
                needed.append(part)
    if where is not None:
        fact = fact.filter(F.expr(where) if isinstance(where, str) else where)
    group_cols = [F.col(g) if isinstance(g, str) else g for g in group_by]
    aggs = [METRICS[n].aggregate().alias(n) for n in needed]
    grouped = fact.groupBy(*group_cols).agg(*aggs) if group_cols else fact.agg(*aggs)
    key_names = [c for c in grouped.columns if c not in needed]
    out = []
    for m in metrics:
        if m.is_ratio:
            out.append(ratio_column(F.col(m.numerator), F.col(m.denominator)).alias(m.name))
        else:
            out.append(F.col(m.name))
    return grouped.select(*[F.col(k) for k in key_names], *out)


def _side_by_side(parts: Sequence[DataFrame], metric_names: Sequence[str], group_by: Sequence[str]) -> DataFrame:
    """The metrics of several facts in one row per group.

    Each group occurs at most once per fact, so ``max`` picks that fact's value.
    Grouping treats null keys as equal, which a plain join would not.
    """
    if len(parts) == 1:
        return parts[0]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    folded = [F.max(n).alias(n) for n in metric_names]
    return stacked.groupBy(*group_by).agg(*folded) if group_by else stacked.agg(*folded)


def query_metrics(
    facts: dict[str, DataFrame],
    metric_names: Sequence[str],
    group_by: Sequence[str] = (),
    where: dict[str, Column | str] | None = None,
    fill_counts: bool = True,
    dimensions: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate any mix of metrics, grouped by columns both facts can reach.

    ``facts`` maps ``"events"``/``"sessions"`` to the fact DataFrames.  Grouping
    columns that a fact lacks are joined from ``dimensions``, which maps
    ``"item_dimension"`` and ``"category_dimension"`` to theirs.  Each fact is
    aggregated on its own; with both present the results are joined with a
    null-safe full outer join on the grouping columns.  A group that one
    fact lacks gets 0 for that fact's counts (``fill_counts``) and null for
    its ratios.  Output columns follow ``group_by`` then ``metric_names``.
    """
    metrics = _resolve(metric_names)
    where = where or {}
    by_fact: dict[str, list[str]] = {}
    for m in metrics:
        by_fact.setdefault(m.fact, []).append(m.name)
    parts = []
    for fact_name, names in by_fact.items():
        if fact_name not in facts:
            raise KeyError(f"metrics {names} need the {fact_name} fact")
        fact = facts[fact_name]
        if dimensions:
            fact = with_dimensions(fact_name, fact, group_by, dimensions)
        missing = [g for g in group_by if g not in fact.columns]
        if missing:
            raise ValueError(f"{fact_name} metrics cannot be grouped by {missing}")
        parts.append(aggregate_fact(fact, names, group_by, where.get(fact_name)))
    result = _side_by_side(parts, metric_names, group_by)
    if fill_counts and len(parts) > 1:
        result = fill_missing_counts(result)
    return result.select(*group_by, *metric_names)


def metrics_by_every_dimension(facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """All metrics by each value of every dimension that they can reach.

    One row per dimension_name and dimension_value, as text; facts without a
    value have a row with a null value.  Metrics of a fact that can't reach the
    dimension are null.
    """
    keys = ["dimension_name", "dimension_value"]
    parts = [*_events_by_every_dimension(facts[EVENTS], dimensions, keys), _sessions_by_every_dimension(facts[SESSIONS], keys)]
    return _side_by_side(parts, ALL_METRICS, keys).select(*keys, *ALL_METRICS)


def _by_dimension(rows: DataFrame, names: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Each row once for every named dimension, with the dimension's name and value in ``keys``."""
    name, value = keys
    values = [F.struct(F.lit(n).alias(name), F.col(n).cast("string").alias(value)) for n in names]
    return rows.withColumn("_of", F.explode(F.array(*values))).select(*[c for c in rows.columns if c not in names], "_of.*")


def _events_by_every_dimension(events: DataFrame, dimensions: Mapping[str, DataFrame], keys: Sequence[str]) -> list[DataFrame]:
    """Event metrics by every dimension of the events and their items.

    Most dimensions need no more than the pairs of visitors and items that
    met.  An item has one value of each of its dimensions, so only visitors can
    count for a value through several items.
    """
    events = events.select("visitor_id", "item_id", F.to_date("event_date").alias("event_date"), "event_type")
    pairs = materialized(events.groupBy("visitor_id", "item_id").agg(F.count(F.lit(1)).alias("n")), "visitor-items")
    total, one = F.sum("n").alias("total_events"), lambda column: F.max(F.col(column).isNotNull().cast("long"))
    visitors, items = "unique_event_visitors", "unique_event_items"
    own = {
        "event_date": aggregate_fact(events, EVENT_METRICS, ["event_date"]),
        "event_type": aggregate_fact(events, EVENT_METRICS, ["event_type"]),
        "visitor_id": pairs.groupBy("visitor_id").agg(total, one("visitor_id").alias(visitors), F.count("item_id").alias(items)),
        "item_id": pairs.groupBy("item_id").agg(total, F.count("visitor_id").alias(visitors), one("item_id").alias(items)),
    }
    parts = [rows.select(F.lit(name).alias(keys[0]), F.col(name).cast("string").alias(keys[1]), *EVENT_METRICS) for name, rows in own.items()]

    # Items alike in their own attributes are one kind; every further dimension follows from the kind.
    of_items = [name for name in reachable_dimensions(EVENTS) if name not in own]
    nearest = [name for name in of_items if name in dimensions["item_dimension"].columns]
    seen = materialized(with_dimensions(EVENTS, own["item_id"], nearest, dimensions).withColumn("kind", F.struct(*nearest)), "seen-items")
    kinds = seen.groupBy("kind").agg(*[F.sum(name).alias(name) for name in ("total_events", items)])
    kinds = materialized(kinds.select("*", "kind.*", F.monotonically_increasing_id().alias("kind_id")), "kinds")
    values = _by_dimension(with_dimensions("item_dimension", kinds, of_items, dimensions), of_items, keys).groupBy(*keys)
    values = values.agg(*[F.sum(name).alias(name) for name in ("total_events", items)], F.sort_array(F.collect_set("kind_id")).alias("kinds"))
    values = materialized(values, "values")

    # Values of the same kinds have the same visitors, who are counted once for all of them.
    groups = materialized(values.select("kinds").distinct().withColumn("group", F.monotonically_increasing_id()), "groups")
    groups_of = groups.select("group", F.explode("kinds").alias("kind_id")).groupBy("kind_id").agg(F.collect_list("group").alias("groups"))
    kind_of = seen.join(kinds.select("kind", "kind_id"), "kind").select(F.col("item_id").alias("_item"), "kind_id")
    met = pairs.join(kind_of, F.col("item_id").eqNullSafe(F.col("_item"))).select("visitor_id", "kind_id").distinct()
    met = met.join(groups_of, "kind_id").select("visitor_id", F.explode("groups").alias("group"))
    met = met.groupBy("group").agg(F.count_distinct("visitor_id").alias(visitors)).join(groups, "group")
    return [*parts, values.join(met, "kinds").select(*keys, *EVENT_METRICS)]


def _sessions_by_every_dimension(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Session metrics by every dimension of the sessions.

    They are all sums, so sessions alike in every dimension but the visitor are
    added up before they go to each of their dimensions.
    """
    alike = [name for name in reachable_dimensions(SESSIONS) if name != "visitor_id"]
    visitors = aggregate_fact(sessions, SESSION_SIMPLE_METRICS, ["visitor_id"])
    both = _by_dimension(visitors, ["visitor_id"], keys).union(_by_dimension(aggregate_fact(sessions, SESSION_SIMPLE_METRICS, alike), alike, keys))
    sums = both.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in SESSION_SIMPLE_METRICS])
    ratios = [ratio_column(F.col(METRICS[n].numerator), F.col(METRICS[n].denominator)).alias(n) for n in SESSION_RATIO_METRICS]
    return sums.select("*", *ratios)


def fill_missing_counts(df: DataFrame) -> DataFrame:
    """Read a missing simple metric as 0; ratios stay null."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).alias(c)
            if c in METRICS and not METRICS[c].is_ratio
            else F.col(c)
            for c in df.columns
        ]
    )


# Each fact's default time dimension.
DEFAULT_TIME = {EVENTS: "event_date", SESSIONS: "session_date"}
GRAINS = ("day", "week", "month", "quarter", "year")


def metrics_by_time(
    facts: dict[str, DataFrame],
    metric_names: Sequence[str],
    grain: str = "day",
    time_column: str = "metric_time",
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Metrics rolled up on each fact's default time dimension at ``grain``.

    Each fact's time is truncated to the first day of its grain (weeks start
    on Monday) and exposed as ``time_column``, a date; distinct counts and
    ratios are recomputed at that grain.  With a ``calendar`` (one row per
    period in ``time_column``), every period is listed and periods without
    data read 0 for counts and null for ratios; data outside the calendar is
    dropped.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    timed = {
        name: df.withColumn(time_column, F.date_trunc(grain, F.col(DEFAULT_TIME[name])).cast("date"))
        for name, df in facts.items()
    }
    result = query_metrics(timed, metric_names, [time_column])
    if calendar is None:
        return result
    periods = calendar.select(time_column).distinct()
    return fill_missing_counts(periods.join(result, time_column, "left")).select(
        time_column, *metric_names
    )
