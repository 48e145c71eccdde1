"""Items that each visitor is likely to want next, learned from what all visitors did before.

The model has two tables.  One holds how many visitors each item had, which is
the interest to expect from anyone.  The other holds, for every item, the items
that its visitors moved on to clearly more often than the others' popularity explains.
Each item that a visitor has seen speaks for a new one: with the general interest
in it, and with what the link between the two adds.  The sum is the visitor's
interest, so it is greater for those who look at much.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.config import materialized
from clickmart.operators.reshape import global_row_number
from clickmart.operators.sessions import sessionize
from clickmart.plans.behaviour_jobs import RECOMMENDED_ITEMS, item_moves
from clickmart.plans.model_jobs import models
from clickmart.plans.warehouse import WAREHOUSE_NAMESPACE
from clickmart.sources.publish import publish_table

LEARNED_UNTIL = dt.datetime(2015, 8, 1, tzinfo=dt.UTC)
INTEREST_TABLE = f"{WAREHOUSE_NAMESPACE}.item_interest"
LINKS_TABLE = f"{WAREHOUSE_NAMESPACE}.item_links"
#: Chance alone seldom moves a count by more than so many standard deviations; only what is beyond makes a link.
CHANCE_DEVIATIONS = 3.0
#: The strongest links kept for each item.
LINKS_PER_ITEM = 50
#: The most popular items, few enough to be sent to every task.
SHARED_PLACES = 10_000


def item_interest(seen: DataFrame) -> DataFrame:
    """item_id, its visitors, its place by falling number of visitors (ties: smaller id) and their share of all visitors."""
    n_visitors = float(max(seen.select("visitor_id").distinct().count(), 1))
    counted = seen.groupBy("item_id").agg(F.count(F.lit(1)).alias("visitor_count"))
    placed = global_row_number(counted, [F.desc("visitor_count"), F.asc("item_id")], "place")
    return placed.select("item_id", "visitor_count", F.col("place").cast("bigint").alias("place"), (F.col("visitor_count") / n_visitors).alias("interest"))


def item_links(moves: DataFrame, interest: DataFrame) -> DataFrame:
    """item_id, next_item_id and the interest that having seen the one adds to the other."""
    counted = moves.distinct().groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("moved"))
    counted = counted.join(interest.select("item_id", "visitor_count"), "item_id")
    counted = counted.join(interest.select(F.col("item_id").alias("next_item_id"), "interest"), "next_item_id")
    by_chance = F.col("visitor_count") * F.col("interest") + CHANCE_DEVIATIONS * F.sqrt("moved")
    added = (F.col("moved") - by_chance) / F.col("visitor_count")
    strongest = Window.partitionBy("item_id").orderBy(F.desc("added_interest"), "next_item_id")
    links = counted.select("item_id", "next_item_id", added.alias("added_interest")).where("added_interest > 0")
    return links.withColumn("n", F.row_number().over(strongest)).where(F.col("n") <= LINKS_PER_ITEM).drop("n")


def popular_new_items(seen: DataFrame, interest: DataFrame, n: int = RECOMMENDED_ITEMS) -> DataFrame:
    """visitor_id, item_id, interest: the ``n`` most popular items that each visitor hasn't seen.

    Between the places of the items that a visitor has seen lie those of the new
    ones.  Only the gaps that hold the first ``n`` are filled in.
    """
    own = seen.join(interest.select("item_id", "place"), "item_id").select("visitor_id", "place")
    start = seen.select("visitor_id").distinct().withColumn("place", F.lit(0).cast("bigint"))
    in_order = Window.partitionBy("visitor_id").orderBy("place")
    gaps = own.union(start).select(
        "visitor_id",
        "place",
        (F.col("place") - F.row_number().over(in_order) + 1).alias("new_before"),
        F.lead("place").over(in_order).alias("next_seen"),
    )
    end = F.least(F.col("next_seen") - 1, F.col("place") + n - F.col("new_before"))
    gaps = gaps.where(F.col("new_before") < n).withColumn("end", end).where("end > place")
    new = gaps.select("visitor_id", F.explode(F.sequence(F.col("place") + 1, F.col("end"))).alias("place"))
    items = interest.select("place", "item_id", "interest")
    is_shared = F.col("place") <= SHARED_PLACES
    shared = new.where(is_shared).join(F.broadcast(items.where(is_shared)), "place")
    return shared.union(new.where(~is_shared).join(items.where(~is_shared), "place")).drop("place")


def ranked_interest(seen: DataFrame, interest: DataFrame, links: DataFrame, popular: DataFrame, n: int = RECOMMENDED_ITEMS) -> DataFrame:
    """Each visitor's ``n`` best new items, out of those linked with the visitor's own and the popular ones."""
    own_items = seen.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n_seen"))
    linked = seen.join(links, "item_id").groupBy("visitor_id", F.col("next_item_id").alias("item_id")).agg(F.sum("added_interest").alias("added"))
    linked = linked.join(seen, ["visitor_id", "item_id"], "left_anti").join(interest.select("item_id", "interest"), "item_id")
    candidates = linked.select("visitor_id", "item_id", "interest", "added").union(popular.select("visitor_id", "item_id", "interest", F.lit(0.0)))
    best = candidates.groupBy("visitor_id", "item_id").agg(F.max("interest").alias("interest"), F.max("added").alias("added"))
    # Rounded, as the order of a sum changes its last digits.
    score = F.round(F.col("n_seen") * F.col("interest") + F.col("added"), 9)
    best = best.join(own_items, "visitor_id").select("visitor_id", "item_id", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("visitor_id").orderBy(F.desc("score"), "item_id"))
    ranked = best.withColumn("recommendation_rank", rank).where(F.col("recommendation_rank") <= n)
    return ranked.select("visitor_id", "recommendation_rank", "item_id", "score")


def visitor_item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new items for every visitor, learned from events before the cutoff.

    The model stays in two tables.  The session view ``recommendation_hits``
    says how many of the recommended items their visitors came to since the
    cutoff, beside the hits of recommending the most popular new items.
    """
    events = models(spark, folder).stage_events.where("item_id is not null")
    past = events.where(F.col("event_timestamp") < F.lit(LEARNED_UNTIL))
    seen = materialized(past.select("visitor_id", "item_id").distinct(), "seen-items")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{WAREHOUSE_NAMESPACE}`")
    publish_table(item_interest(seen), INTEREST_TABLE)
    interest = spark.table(INTEREST_TABLE)
    publish_table(item_links(item_moves(sessionize(past)), interest), LINKS_TABLE)

    popular = materialized(popular_new_items(seen, interest), "popular-items")
    ranked = materialized(ranked_interest(seen, interest, spark.table(LINKS_TABLE), popular), "recommendations")
    since = events.where(F.col("event_timestamp") >= F.lit(LEARNED_UNTIL)).select("visitor_id", "item_id").distinct()
    both = ranked.select("visitor_id", "item_id", F.lit(True).alias("is_ranked")).union(popular.select("visitor_id", "item_id", F.lit(False)))
    hits = both.join(since, ["visitor_id", "item_id"], "left_semi")
    hits.agg(F.count_if("is_ranked").alias("hits"), F.count_if(~F.col("is_ranked")).alias("popular_hits")).createOrReplaceTempView("recommendation_hits")
    return ranked
