"""Mixing of sources to target weights, on an evenly spread schedule.

Each source gets a share of the mix by its weight, but at most twice its own
size; what it can't take is shared among the others.  The mix is a row of
slots.  Slot ``n`` goes to the source in whose share the ``n``-th van der Corput
point lies, so that after any number of slots each source has had about its
share.  A source's documents are shuffled, laid end to end (twice, as they may
be needed again) and cut into blocks of equal length.  Its slots take its blocks
in turn, and the last one stops at the target.

Running totals are taken in two steps, over bounded parts of a source and over
the parts' sums, so that a source that holds most rows is no single task's work.
All order comes from hashes: a rerun gives the same mix.

Sizes are words.  Null and empty texts have none and are never taken.  A null
source is a source of its own.  Repeated rows are mixed each on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

BLOCK_WORDS = 1024
MOST_REPEATS = 2
#: Rows in one part of a running total, about.
PART_ROWS = 100_000
#: The points' range is looked up in so many cells.
CELLS = 4096


def n_words(text: Column) -> Column:
    """Runs of characters other than space, tab and U+000A to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: str, part: str, order: Sequence[str], amount: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``amount`` over the rows of the group before each row.

    Rows are ordered by ``part``, then ``order``.  No task sees more than one part of a group.
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_amount", amount)
    parts = df.groupBy(group, part).agg(F.sum("_amount").alias("_sum"))
    earlier = F.coalesce(F.sum("_sum").over(before(Window.partitionBy(group).orderBy(part))), F.lit(0))
    inside = F.coalesce(F.sum("_amount").over(before(Window.partitionBy(group, part).orderBy(*order))), F.lit(0))
    return (
        df.withColumn("_inside", inside)
        .join(parts.select(group, part, earlier.alias("_earlier")), [group, part])
        .withColumn(name, F.col("_earlier") + F.col("_inside"))
        .drop("_amount", "_inside", "_earlier")
    )


def source_targets(sizes: DataFrame, weights: Sequence[int], percent: int) -> DataFrame:
    """number, source, source_size, target and the range [low, high) of the schedule's points, for each source.

    Sources in text order, null last, take ``weights`` in turn and share
    ``percent`` of all sizes.  The level that a unit of weight gets is the
    highest that any choice of sources held at their limit gives.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()  # a row for each source
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    numbered = sources.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    limit = MOST_REPEATS * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * percent / 100 - F.coalesce(F.sum(limit).over(by_limit), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0))
    levelled = numbered.withColumn("level", left / weight_left)
    target = F.least(limit.cast("double"), F.col("weight") * F.max("level").over(everything))
    up_to = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("target").over(up_to) / F.sum("target").over(everything)
    return (
        levelled.withColumn("target", target)
        .withColumn("high", F.when(F.sum("target").over(everything) > 0, high).otherwise(0.0))
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
        .select("number", "source", "source_size", "target", "low", "high")
    )


def van_der_corput(n: Column, bits: int = 40) -> Column:
    """The binary digits of n mirrored at the point: 0, 1/2, 1/4, 3/4, 1/8 and so on."""
    return F.conv(F.reverse(F.lpad(F.bin(n), bits, "0")), 2, 10).cast("double") / F.lit(float(1 << bits))


def schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot, number (of the source) and block (how many slots the source had before)."""
    spark = targets.sparkSession
    needed = F.ceil(F.col("target") / block)
    total = targets.agg(F.coalesce(F.sum(needed), F.lit(0))).first()[0]
    cell = lambda x: F.least(F.floor(x * CELLS), F.lit(CELLS - 1))
    shares = targets.where("high > low").select("number", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell"))
    slots = spark.range(int(total)).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point"))
    slots = (
        slots.withColumn("cell", cell(F.col("point")))
        .join(shares, "cell")
        .where("point >= low and point < high")
        .select("slot", "number", F.floor(F.col("slot") / PART_ROWS).alias("part"))
    )
    slots = running_total(slots, "number", "part", ["slot"], F.lit(1), "block").select("slot", "number", "block")
    # Rounding leaves some sources a few slots short, and others a few over.
    given = slots.groupBy("number").agg(F.count("*").alias("given"))
    short = (
        targets.select("number", needed.alias("needed"))
        .join(given, "number", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < needed")
        .select("number", F.explode(F.sequence(F.col("given"), F.col("needed") - 1)).alias("block"))
    )
    return slots.union(short.select((F.col("block") + int(total)).alias("slot"), "number", "block"))


def mix_sources(docs: DataFrame, weights: Sequence[int], percent: int, block: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source) as pieces of documents.

    Columns: row (a number within source and part that tells rows apart),
    part, doc_id, size, source, source_size, target, slot, and the words
    ``first`` to ``first + words`` that the slot takes.  A document that the mix
    doesn't take has one row without a slot and 0 words.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", n_words(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, percent), "targets")
    bits = max(1, (sizes.count() // PART_ROWS).bit_length())

    same = F.col("source").eqNullSafe(F.col("_source"))
    placed = sizes.join(targets.withColumnRenamed("source", "_source"), same).drop("_source", "low", "high")
    placed = placed.withColumn("shuffled", F.xxhash64("doc_id", "size", F.lit(seed)))
    placed = placed.withColumn("part", F.shiftrightunsigned("shuffled", 64 - bits))
    row = F.row_number().over(Window.partitionBy("number", "part").orderBy("shuffled", "doc_id", "size"))
    placed = running_total(placed.withColumn("row", row), "number", "part", ["row"], F.col("size"), "start")

    laps = F.explode_outer(F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda lap: F.col("start") + lap * F.col("source_size")), lambda at: (at < F.col("target")) & (F.col("size") > 0)))
    lapped = placed.withColumn("at", laps)
    blocks = F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))
    pieces = lapped.withColumn("block", F.explode_outer(F.when(F.col("at").isNotNull(), blocks)))
    taken_from = F.greatest(F.col("at"), F.col("block") * block)
    taken_to = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block, F.round("target").cast("long"))
    words = F.when(F.col("slot").isNotNull(), F.greatest(taken_to - taken_from, F.lit(0))).otherwise(0)
    return pieces.join(schedule(targets, block), ["number", "block"], "left").select(
        "row", "part", "doc_id", "size", "source", "source_size", "target", "slot", (taken_from - F.col("at")).alias("first"), words.alias("words")
    )


def words_taken(mix: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target and taken (words in the mix, repeats counted) for each document of a mix."""
    own = ["source", "part", "row", "doc_id", "size", "source_size", "target"]
    return mix.groupBy(*own).agg(F.sum("words").alias("taken")).select("doc_id", "source", "size", "source_size", "target", "taken")
