"""Near-duplicate documents: sketches, banding, exact checks and connected groups.

A document is the set of its distinct runs of five words, with A-Z lower-cased;
a document of fewer words is a single run of all it has.  Two documents are
linked when their sets share at least 85 of 100 elements of their union, and
linked documents form a group, however long the chain between them.

1. **Sketch.** Fast similarity sketching places every element of a set in a
   hashed bin, round after round, until all bins are filled.  Two sets agree in
   a bin about as often as their similarity says.
2. **Bands.** Documents that agree in all bins of a band are candidates.  Equal
   sets count as one from the start, so thousands of copies make no pairs.
3. **Check.** Elements that no other candidate has show which candidates can't
   be similar enough to any or to a certain other one.  The rest are compared,
   on full sets, with the hub of their band: the member with the fewest elements
   of its own.  Only those that are then still in different groups are compared
   with each other.
4. **Groups.** Links are contracted to stars around the smallest member.

At a similarity of 85 % two sets miss each other in all bands once in a million.

Null, empty and blank texts have no elements, and each is a group of its own.
Repeated rows share a group.  Null document ids are never the smallest of a
group unless it has no others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickmart.llm.storage import row_key, stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BANDS, BINS_PER_BAND = 30, 6
BINS = BANDS * BINS_PER_BAND

#: Up to so many keys of documents to be checked go to all executors; more are joined by a shuffle.
MOST_BROADCAST_KEYS = 500_000

_U = np.uint64
_ROUND_SEEDS = np.random.default_rng(5).integers(1, 2**63, 2 * BINS, dtype=np.uint64)
_BAND_FACTORS = np.random.default_rng(6).integers(1, 2**63, (BANDS, BINS_PER_BAND), dtype=np.uint64) | _U(1)
_EMPTY = _U(2**64 - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A good 64-bit hash of each 64-bit integer."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingles(text: str | None) -> np.ndarray:
    """The distinct runs of five words of a text, as sorted 64-bit hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes know just A-Z and the six ASCII spaces
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxh3_64_intdigest(word) for word in words], np.uint64)
    runs = max(1, len(words) - SHINGLE_WORDS + 1)
    found = np.full(runs, len(words) if runs == 1 else SHINGLE_WORDS, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        found = mixed(found + hashes[i : i + runs])
    return np.unique(found)


def sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketch: the least (round, hash) that fell into each bin.

    In the first rounds an element's hash picks its bin; should bins still be
    empty after as many rounds as there are bins, each later round fills one.
    """
    best = np.full(bins, _EMPTY)
    for round_ in range(2 * bins):
        hashes = mixed(elements ^ _ROUND_SEEDS[round_])
        values = (hashes >> _U(10)) | _U(round_ << 54)
        if round_ < bins:
            np.minimum.at(best, (hashes % _U(bins)).astype(np.intp), values)
        else:
            best[round_ - bins] = min(best[round_ - bins], values.min())
        if best.max() != _EMPTY:
            break
    return best


def bands(elements: np.ndarray) -> np.ndarray:
    """A hash of each band of the sketch; sets that agree in one are candidates."""
    rows = mixed(sketch(elements).reshape(BANDS, BINS_PER_BAND)) * _BAND_FACTORS
    return mixed(rows.sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sketched(docs: DataFrame) -> DataFrame:
    """row, doc_id, n_shingles, the hash of the whole set and its bands, for each document."""
    schema = pa.schema(
        [("row", pa.string()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.string()), ("bands", pa.list_(pa.int64()))]
    )

    def sketch_all(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, sizes, nodes, own_bands = batch.slice(start, 1000), [], [], []
                for text in part.column(2):
                    own = shingles(text.as_py())
                    sizes.append(len(own))
                    nodes.append(hashlib.md5(own.tobytes()).hexdigest() if len(own) else None)
                    own_bands.append(bands(own) if len(own) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(c, f.type) for c, f in zip((sizes, nodes, own_bands), [*schema][2:]))], schema=schema
                )

    return docs.mapInArrow(sketch_all, "row string, doc_id long, n_shingles long, node string, bands array<long>")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("a_set")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("elements").alias("b_set")), "b")
        .where(100 * common >= SIMILARITY_PERCENT * union)
        .select("a", "b")
    )


def _may_be_similar(size: Column, alone: Column, other_size: Column, other_alone: Column) -> Column:
    """Whether two sets can be similar enough, given their sizes and how many elements no other candidate has."""
    common = F.least(size - alone, other_size - other_alone)
    return 100 * common >= SIMILARITY_PERCENT * (size + other_size - common)


def connected(links: DataFrame) -> DataFrame:
    """node and group (the smallest node it is connected with) for every node of ``links`` (a, b).

    Each round hangs the larger neighbours of every node on its smallest one,
    and then the smaller ones, until only stars are left.
    """
    both = lambda edges: edges.union(edges.select("b", "a")).distinct()
    edges, before = stored(links.where("a <> b"), "links"), None
    while True:
        around = both(edges)
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        edges = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        edges = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(edges.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            ends = edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).union(ends)
        before = now


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of each document of ``docs`` (doc_id, text).

    Returns row (a hash of id and text), doc_id, n_shingles, component_id (the
    smallest doc_id in its group) and kept: whether it is the one that stands
    for the group.  Of a group without ids, the row with the smallest hash stays.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(_sketched(texts), "sketches")

    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(
        F.min("row").alias("row"), F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands")
    )
    in_bands = nodes.select("node", "row", "size", F.explode("bands").alias("band"))
    shared_bands = in_bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(in_bands.join(shared_bands, "band").drop("members"), "bands")

    needed = stored(members.select("node", "row").distinct(), "candidates")
    few = needed.count() <= MOST_BROADCAST_KEYS
    wanted = texts.join(F.broadcast(needed) if few else needed, "row").select("node", "text")

    def elements(batches):
        for batch in batches:
            own = [shingles(text.as_py()).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int64()))], ["node", "elements"])

    sets = stored(wanted.mapInArrow(elements, "node string, elements array<long>").dropDuplicates(["node"]), "sets")

    owners = sets.select(F.xxhash64("node").alias("key"), F.explode("elements").alias("element"))
    single = owners.groupBy("element").agg(F.count("*").alias("n"), F.min("key").alias("key")).where("n = 1")
    alone = single.groupBy("key").agg(F.count("*").alias("alone"))
    members = members.withColumn("key", F.xxhash64("node")).join(alone, "key", "left").drop("key", "row")
    members = members.withColumn("alone", F.coalesce("alone", F.lit(0)))
    members = stored(members.where(100 * (F.col("size") - F.col("alone")) >= SIMILARITY_PERCENT * F.col("size")), "bands")

    hubs = members.groupBy("band").agg(F.min(F.struct("alone", "node", "size")).alias("hub"))
    to_hub = members.join(hubs, "band").where(
        (F.col("node") != F.col("hub.node")) & _may_be_similar(F.col("size"), F.col("alone"), F.col("hub.size"), F.col("hub.alone"))
    )
    links = stored(_linked(to_hub.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct(), sets), "links")
    groups = connected(links)

    # What hubs didn't connect: members of one band that are still in different groups.
    placed = members.join(groups, "node", "left").select("band", "node", "size", "alone", F.coalesce("group", "node").alias("group"))
    mixed_bands = placed.groupBy("band").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first <> last")
    placed = stored(placed.join(mixed_bands.select("band"), "band"), "bands")
    placed = placed.join(placed.groupBy("node").agg(F.collect_set("band").alias("bands")), "node")
    placed = placed.select("band", "node", "size", "alone", "group", "bands")
    other = placed.toDF("band", "b", "b_size", "b_alone", "b_group", "b_bands")
    across = placed.join(other, "band").where(
        (F.col("group") < F.col("b_group"))
        & _may_be_similar(F.col("size"), F.col("alone"), F.col("b_size"), F.col("b_alone"))
        & (F.col("band") == F.array_min(F.array_intersect("bands", "b_bands")))  # each pair in one band only
    )
    more = stored(_linked(across.select(F.col("node").alias("a"), "b"), sets), "links")
    if not more.isEmpty():
        groups = connected(links.union(more))

    own = F.coalesce("group", "node", "row")
    placed = stored(sketched.drop("bands").join(groups, "node", "left").withColumn("group", own).drop("node"), "groups")
    firsts = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.min("row").alias("first_row"))
    stays = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull() & (F.col("row") == F.col("first_row")))
    return placed.join(firsts, "group").select("row", "doc_id", "n_shingles", "component_id", stays.alias("kept"))
