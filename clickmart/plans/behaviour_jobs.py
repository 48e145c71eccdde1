"""What visitors do next, what they buy together, whether they come back, and whether they leave their carts.

Each job takes a session and the folder of raw tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.config import materialized
from clickmart.functions.time import whole_seconds_between
from clickmart.plans.model_jobs import models
from clickmart.plans.warehouse import WAREHOUSE_NAMESPACE
from clickmart.schemas import ADD_TO_CART, TRANSACTION, VIEW
from clickmart.sources.publish import publish_table

RECOMMENDED_ITEMS = 10
#: Events of one session that a single task puts in order.
MOVES_PER_TASK = 10_000

#: Sessions that must share a path.
PATH_SESSIONS = 5
#: Steps of a session whose items aren't all paired with one another.
LONG_SESSION_STEPS = 1_000
#: Items of one order that a single task pairs with all others.
ORDER_ITEMS_PER_TASK = 1_000

DAILY_VISITORS_TABLE = f"{WAREHOUSE_NAMESPACE}.daily_visitors"
#: Sketches of 2**16 registers are off by 0.4 % in a typical case.
SKETCH_SIZE_LOG2 = 16

RISK_CUTOFF = dt.datetime(2015, 8, 1, tzinfo=dt.UTC)
RISK_MODEL_TABLE = f"{WAREHOUSE_NAMESPACE}.cart_risk_model"
#: The overall share counts like so many sessions of each kind.
PRIOR_SESSIONS = 50.0


# -- next items ---------------------------------------------------------------------


def item_moves(numbered_events: DataFrame, per_task: int = MOVES_PER_TASK) -> DataFrame:
    """visitor_id, item_id and next_item_id for each step from one item to another within a session.

    Long sessions are cut into stretches, and each stretch's last item is linked
    with the first of the next one, so no session is one task's work.
    """
    session = ["visitor_id", "session_number"]
    rows = numbered_events.where("item_id is not null").select(
        *session, "item_id", "event_sequence_number", F.floor(F.col("event_sequence_number") / per_task).alias("stretch")
    )
    onward = F.lead("item_id").over(Window.partitionBy(*session, "stretch").orderBy("event_sequence_number"))
    ends = rows.groupBy(*session, "stretch").agg(
        F.min_by("item_id", "event_sequence_number").alias("first"), F.max_by("item_id", "event_sequence_number").alias("item_id")
    )
    across = F.lead("first").over(Window.partitionBy(*session).orderBy("stretch"))
    steps = rows.select("visitor_id", "item_id", onward.alias("next_item_id"))
    steps = steps.union(ends.select("visitor_id", "item_id", across.alias("next_item_id")))
    return steps.where("next_item_id <> item_id")


def next_item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For every item, the ten items that most visitors moved on to within a session.

    Visitors are counted per pair of items; each task then keeps the ten best of
    its pairs before they are ranked, so a popular item isn't sorted as a whole.
    """
    moves = item_moves(models(spark, folder).numbered_events).distinct()
    counted = moves.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("visitor_count"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("visitor_count"), "next_item_id")
    ranked = counted.withColumn("recommendation_rank", F.row_number().over(best_first))
    return ranked.where(F.col("recommendation_rank") <= RECOMMENDED_ITEMS).select("item_id", "recommendation_rank", "next_item_id", "visitor_count")


# -- paths --------------------------------------------------------------------------


def _onward(held: DataFrame, steps: DataFrame, session: list[str]) -> DataFrame:
    """Each held path with every later item of its session, and where that item comes first."""
    later = held.join(steps.drop("is_long"), session).where((F.col("at") > F.col("end")) & (F.col("item") != F.col("last")))
    in_most = F.max(F.least("path_long", "item_long")).alias("in_most")
    return later.groupBy(*session, "is_long", "path", "item").agg(F.min("at").alias("end"), in_most)


def _next_steps(wanted: DataFrame, steps: DataFrame, session: list[str]) -> DataFrame:
    """``wanted`` with its end moved on to the session's next step at the wanted item; rows without such a step are left out."""
    columns = [*session, "item", "path", "at"]
    rows = wanted.withColumnRenamed("end", "at").select(columns).union(steps.withColumn("path", F.lit(None).cast("string")).select(columns))
    backwards = Window.partitionBy(*session, "item").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.last(F.when(F.col("path").isNull(), F.col("at")), ignorenulls=True).over(backwards)
    return rows.withColumn("end", step).where("path is not null and end is not null").drop("at")


def frequent_session_paths(spark: SparkSession, folder: str, long_session: int = LONG_SESSION_STEPS) -> DataFrame:
    """The paths from item to item, of any length, that at least five sessions share.

    A session holds a path if it has the items in this order, whatever lies
    between them.  Each round makes the paths one item longer: where a session's
    first way along a path ends, any later item continues it.  Only paths that
    enough sessions hold go into the next round, as no part of a common path is
    rarer than the whole.

    A crawler's session can have millions of steps, too many to pair with one
    another.  A common path whose beginning or last item is in fewer than five
    long sessions is in a shorter one too, so the shorter sessions name the paths
    that can be common, and the long ones are only searched for those.  Long
    sessions name paths themselves where five of them hold both parts.
    """
    session = ["visitor_id", "session_number"]
    steps = models(spark, folder).numbered_events.where("item_id is not null")
    steps = materialized(steps.select(*session, F.col("item_id").alias("item"), F.col("event_sequence_number").alias("at")), "steps")
    sizes = steps.groupBy(*session).agg(F.count(F.lit(1)).alias("n"))
    long = materialized(sizes.where(F.col("n") > long_session).select(*session, F.lit(True).alias("is_long")), "long-sessions")
    steps = steps.join(long, session, "left").withColumn("is_long", F.coalesce("is_long", F.lit(False)))
    items = steps.select(*session, "item", "is_long").distinct().groupBy("item")
    items = items.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_long").alias("item_long")).where(F.col("n") >= PATH_SESSIONS)
    steps = materialized(steps.join(items.drop("n"), "item"), "common-steps")
    held = steps.groupBy(*session, "is_long", "item", "item_long").agg(F.min("at").alias("end"))
    held = held.select(*session, "is_long", F.col("item").cast("string").alias("path"), F.col("item").alias("last"), "end", F.col("item_long").alias("path_long"))

    names_paths = lambda n_long: ~F.col("is_long") | (F.col(n_long) >= PATH_SESSIONS)
    found = []
    while True:
        named = _onward(held.where(names_paths("path_long")), steps.where(names_paths("item_long")), session).groupBy("path", "item").agg(
            F.count_if(~F.col("is_long")).alias("n_short"), F.count_if("is_long").alias("n_naming"), F.max("in_most").alias("in_most")
        )
        can_hold = F.when(F.col("in_most") < PATH_SESSIONS, F.col("in_most")).otherwise(F.col("n_naming"))
        named = materialized(named.where(F.col("n_short") + can_hold >= PATH_SESSIONS).select("path", "item", "n_short"), "named-paths")
        wanted = named.join(held.where("is_long"), "path").select(*session, "path", "item", "end")
        in_long = materialized(_next_steps(wanted, steps.where("is_long"), session), "in-long-sessions")

        n_long = F.coalesce("n_long", F.lit(0))
        shared = named.join(in_long.groupBy("path", "item").agg(F.count(F.lit(1)).alias("n_long")), ["path", "item"], "left")
        shared = shared.select("path", "item", n_long.alias("path_long"), (F.col("n_short") + n_long).alias("session_count"))
        shared = materialized(shared.where(F.col("session_count") >= PATH_SESSIONS), "paths")
        longer = F.concat_ws(" > ", "path", "item").alias("path")
        found.append(shared.select(longer, F.lit(len(found) + 2).alias("path_length"), "session_count"))
        if shared.isEmpty():
            return reduce(DataFrame.union, found)

        # An item that ends no common path of this length ends no longer one.
        steps = materialized(steps.join(shared.select("item").distinct(), "item", "left_semi"), "common-steps")
        held = held.where("not is_long").join(shared.select("path").distinct(), "path", "left_semi")
        ways = _onward(held, steps.where("not is_long"), session).drop("in_most").unionByName(in_long.withColumn("is_long", F.lit(True)))
        held = ways.join(shared, ["path", "item"]).select(*session, "is_long", longer, F.col("item").alias("last"), "end", "path_long")
        held = materialized(held, "held-paths")


# -- items bought together ----------------------------------------------------------


def items_bought_together(spark: SparkSession, folder: str, per_task: int = ORDER_ITEMS_PER_TASK) -> DataFrame:
    """Pairs of items in the same order, and how much more often they meet than by chance.

    Pairs come from joining the items of each order with one another.  An order
    of very many items is cut into parts, each of which meets all its items in a
    task of its own.
    """
    order = ["visitor_id", "transaction_id"]
    bought = models(spark, folder).stage_events.where((F.col("event_type") == TRANSACTION) & F.col("item_id").isNotNull() & F.col("transaction_id").isNotNull())
    bought = materialized(bought.select(*order, "item_id").distinct(), "bought")
    sizes = bought.groupBy(*order).agg(F.ceil(F.count(F.lit(1)) / per_task).cast("int").alias("parts"))
    n_orders = float(sizes.count())
    counts = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_order_count"))

    sized = bought.join(sizes, order)
    one = sized.select(*order, "item_id", F.pmod(F.xxhash64("item_id"), "parts").cast("int").alias("part"))
    other = sized.select(*order, F.col("item_id").alias("other_item_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.join(other, [*order, "part"]).where("item_id < other_item_id")
    together = pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("order_count"))
    chance = F.col("item_order_count").cast("double") * F.col("other_item_order_count")
    return (
        together.join(counts, "item_id")
        .join(counts.toDF("other_item_id", "other_item_order_count"), "other_item_id")
        .select("item_id", "other_item_id", "order_count", "item_order_count", "other_item_order_count", (F.col("order_count") * F.lit(n_orders) / chance).alias("lift"))
    )


# -- visitors of any period ---------------------------------------------------------


def store_daily_visitors(events: DataFrame, table: str = DAILY_VISITORS_TABLE) -> None:
    """Replace ``table`` with one sketch of the visitors of each event day."""
    day = F.to_date("event_timestamp").alias("day")
    publish_table(events.groupBy(day).agg(F.hll_sketch_agg("visitor_id", F.lit(SKETCH_SIZE_LOG2)).alias("visitors")), table)


def visitors_over_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """The estimated visitors of every period of event days, and those of its first day who were there on its last.

    Sketches of single days are stored and then united; events aren't read
    again.  A period's sketch adds its last day to the period before.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{WAREHOUSE_NAMESPACE}`")
    store_daily_visitors(models(spark, folder).stage_events)
    days = spark.table(DAILY_VISITORS_TABLE)  # one row per day
    so_far = Window.partitionBy().orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = days.withColumn("starts", F.collect_list("day").over(so_far)).withColumn("period_start", F.explode("starts")).drop("starts")
    periods = periods.join(days.toDF("period_start", "first"), "period_start")
    through = Window.partitionBy("period_start").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    both = size(F.col("first")) + size(F.col("visitors")) - size(F.hll_union("first", "visitors"))
    return periods.select(
        "period_start",
        F.col("day").alias("period_end"),
        size(F.hll_union_agg("visitors").over(through)).alias("visitors"),
        F.greatest(both, F.lit(0.0)).alias("returning_visitors"),
    )


# -- retention ----------------------------------------------------------------------


def visitor_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors by the week of their first event, and the share that is active in each later week.

    Events are shuffled once, as each visitor's set of active weeks.  A cohort
    has a row for every week up to the newest event, also if nobody returned.
    """
    week = F.to_date(F.date_trunc("week", "event_timestamp"))
    visitors = models(spark, folder).stage_events.groupBy("visitor_id").agg(F.collect_set(week).alias("weeks"))
    cohort = F.array_min("weeks").alias("cohort_week")
    active = visitors.select(cohort, F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per cohort.
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("returned"), F.max("week").alias("last_week")
    )
    cohorts = cohorts.withColumn("newest", F.max("last_week").over(Window.partitionBy()))
    weeks = F.sequence("cohort_week", "newest", F.expr("interval 7 days"))
    size = F.col("returned")[F.col("cohort_week")]
    rows = cohorts.select("cohort_week", size.alias("cohort_size"), "returned", F.posexplode(weeks).alias("weeks_later", "week"))
    n_active = F.coalesce(F.try_element_at("returned", "week"), F.lit(0)).alias("active_visitors")
    return rows.select("cohort_week", "weeks_later", "cohort_size", n_active).withColumn(
        "retention_rate", F.col("active_visitors").cast("double") / F.col("cohort_size")
    )


# -- abandoned carts ----------------------------------------------------------------


def _magnitude(n: Column, most: int) -> Column:
    """0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return F.least(F.ceil(F.log2(n + 1)), F.lit(most)).cast("int")


def cart_sessions(numbered_events: DataFrame) -> DataFrame:
    """Sessions with a cart addition: their outcome, and what was known when the first item went into the cart."""
    session = ["visitor_id", "session_id"]
    is_cart = F.col("event_type") == ADD_TO_CART
    carts = numbered_events.groupBy(*session).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.min(F.when(is_cart, F.struct("event_sequence_number", "event_timestamp", "item_id"))).alias("cart"),
        (F.count_if(F.col("event_type") == TRANSACTION) == 0).alias("abandoned"),
    )
    carts = carts.where("cart is not null")
    before = numbered_events.where(F.col("event_type") == VIEW).join(carts.select(*session, "cart"), session)
    seen = before.where("event_sequence_number < cart.event_sequence_number").groupBy(*session).agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("item_id") == F.col("cart.item_id")).alias("same_item_views")
    )
    return carts.join(seen, session, "left").select(
        *session,
        "started_at",
        "ended_at",
        F.col("cart.event_timestamp").alias("cart_added_at"),
        "abandoned",
        _magnitude(F.coalesce("views", F.lit(0)), 4).alias("views_before"),
        F.least(F.coalesce("same_item_views", F.lit(0)), F.lit(2)).cast("int").alias("same_item_views_before"),
        _magnitude(whole_seconds_between(F.col("started_at"), F.col("cart.event_timestamp")) / 60, 4).alias("minutes_before"),
    )


FEATURES = ("views_before", "same_item_views_before", "minutes_before")


def learned_risks(sessions: DataFrame) -> DataFrame:
    """The abandoned share of each kind of session, drawn towards the overall share where there are few.

    The row without features holds the overall share, which is a half if there are no sessions.
    """
    overall = sessions.agg(F.coalesce(F.avg(F.col("abandoned").cast("double")), F.lit(0.5)).alias("risk"))
    share = float(overall.first().risk)
    risk = (F.count_if("abandoned") + share * PRIOR_SESSIONS) / (F.count(F.lit(1)) + PRIOR_SESSIONS)
    kinds = sessions.groupBy(*FEATURES).agg(risk.alias("risk"))
    none = [F.lit(None).cast("int").alias(name) for name in FEATURES]
    return kinds.unionByName(overall.select(*none, F.lit(share).alias("risk")))


def cart_abandonment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each later cart is to be abandoned, judged when its first item is added.

    The model is learned from sessions that ended before the cutoff and kept as
    a table; sessions that started since are scored.  The session view
    ``cart_risk_error`` has the mean squared error beside that of always
    expecting the overall share.
    """
    m = models(spark, folder)
    carts = materialized(cart_sessions(materialized(m.numbered_events, "sessionized")), "carts")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{WAREHOUSE_NAMESPACE}`")
    publish_table(learned_risks(carts.where(F.col("ended_at") < RISK_CUTOFF)), RISK_MODEL_TABLE)
    model = spark.table(RISK_MODEL_TABLE)
    overall = F.lit(model.where(F.col(FEATURES[0]).isNull()).first().risk)
    scored = carts.where(F.col("started_at") >= RISK_CUTOFF).join(model, list(FEATURES), "left")
    scored = scored.withColumn("abandonment_risk", F.coalesce("risk", overall))
    outcome = F.col("abandoned").cast("double")
    error = lambda risk: F.avg((risk - outcome) * (risk - outcome))
    scored.agg(error(F.col("abandonment_risk")).alias("model_error"), error(overall).alias("constant_error")).createOrReplaceTempView("cart_risk_error")
    return scored.select("session_id", "visitor_id", "cart_added_at", "abandoned", "abandonment_risk")
