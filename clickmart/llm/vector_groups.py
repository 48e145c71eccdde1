"""Groups of near-duplicate vectors, through filters shaped as spherical caps.

A filter is a direction, and a vector passes it if it lies within a cap around
it.  Vectors at a cosine of 0.98 pass nearly the same filters, so only those
that share one are compared, by their exact cosine.

1. **Copies.** Equal vectors of a label count as one from the start.
2. **Filters.** Directions form a structured random product code: after a random
   rotation a vector is halved, and each pair of one short code word per half
   makes a direction.  Sorting a vector's products with the short words lists
   all directions that it exceeds without trying the others.  The number of
   directions grows with the vectors of a label, so that caps keep their size.
3. **Join.** Vectors meet in the filters that they passed.  A cap that holds very
   many is cut into blocks, and each two blocks are compared by one task.
4. **Check.** A pair counts in the first filter that both passed.  A task returns
   the number of links of each vector, and just enough links to connect the
   group, so a large group doesn't turn into all of its pairs.

Only vectors of one label and one length are compared.  Vectors that are null,
zero, or hold null or non-finite components, and rows without a label, are
linked with nothing.  Repeated ids are vectors of their own.
"""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.near_dedup import connected
from clickmart.llm.storage import stored
from clickmart.llm.vector_search import usable

COSINE = 0.98
#: Filters that a vector passes on average; one that passes fewer than the least takes its nearest ones.
#: So few pairs at the least cosine miss each other: under one in 5,000 among ten million vectors, and fewer in small tables.
PASSED, LEAST_PASSED = 16, 16
#: Vectors in a cap, on average, and in a block of a cap that holds more.
CAP_VECTORS, BLOCK_VECTORS = 1_000, 2_000
#: Linked pairs whose filters are compared at once.
PAIRS_AT_ONCE = 50_000


@lru_cache(maxsize=16)
def _code(dimensions: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The short code words of both halves, already rotated: two matrices of (dimensions, words)."""
    random = np.random.default_rng([dimensions, words])
    rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
    halves = np.array_split(rotation, 2, axis=1) if dimensions > 1 else [rotation, rotation]
    short = [random.normal(size=(half.shape[1], words)) for half in halves]
    return tuple(half @ (own / np.linalg.norm(own, axis=0) / np.sqrt(2)) for half, own in zip(halves, short))


def passed_filters(vectors: np.ndarray, words: int) -> list[np.ndarray]:
    """The numbers of the filters that each unit vector passes, in ascending order; there are ``words`` squared."""
    share = min(0.5, PASSED / words**2)
    threshold = NormalDist().inv_cdf(1 - share) / np.sqrt(vectors.shape[1])
    first, second = (vectors @ half for half in _code(vectors.shape[1], words))
    orders = np.argsort(-first, axis=1), np.argsort(-second, axis=1)
    found = []
    for a, b, order_a, order_b in zip(first, second, *orders):
        a, b = a[order_a], b[order_b]
        # Word i of the first half passes together with the best words of the second, up to a certain one.
        partners = np.searchsorted(-b, a - threshold, "right")
        total = partners.sum()
        if total >= LEAST_PASSED:
            i = np.repeat(np.arange(words), partners)
            j = np.arange(total) - np.repeat(np.cumsum(partners) - partners, partners)
        else:
            best = np.add.outer(a[:LEAST_PASSED], b[:LEAST_PASSED])
            i, j = np.unravel_index(np.argsort(-best, axis=None)[:LEAST_PASSED], best.shape)
        found.append(np.sort(order_a[i] * words + order_b[j]))
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _with_filters(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the filters that each vector passes, out of the square of its ``words``."""

    def list_filters(batches):
        for batch in batches:
            vectors, passed = batch.column("embedding"), np.empty(len(batch), object)
            kinds, kind = np.unique(np.stack([vectors.value_lengths().to_numpy(), batch.column("words").to_numpy()]), axis=1, return_inverse=True)
            for i, (_, words) in enumerate(kinds.T):
                own = np.flatnonzero(kind == i)
                for places in np.array_split(own, 1 + len(own) // 1000):
                    passed[places] = np.array([*passed_filters(_unit(_matrix(vectors.take(pa.array(places)))), int(words)), None], object)[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(passed, pa.list_(pa.int64()))], [*batch.schema.names, "filters"])

    return nodes.mapInArrow(list_filters, nodes.withColumn("filters", F.lit(None).cast("array<long>")).schema)


def _shared_before(filters: list[np.ndarray], a: np.ndarray, b: np.ndarray, own: int) -> np.ndarray:
    """Whether each pair (a, b) shares a filter with a smaller number than ``own``."""
    width = max(map(len, filters))
    table = np.stack([np.pad(f[f < own], (0, width - np.count_nonzero(f < own)), constant_values=-1) for f in filters])
    shared = np.zeros(len(a), bool)
    for start in range(0, len(a), PAIRS_AT_ONCE):
        left, right = table[a[start : start + PAIRS_AT_ONCE]], table[b[start : start + PAIRS_AT_ONCE]]
        for column in left.T:
            shared[start : start + PAIRS_AT_ONCE] |= ((column[:, None] == right) & (column[:, None] >= 0)).any(axis=1)
    return shared


def _group_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest place that each of ``size`` places is connected with by pairs (a, b)."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compared(key: tuple, cap: pa.Table) -> pa.Table:
    """The links between the vectors of two blocks of a cap, or within one block."""
    own, low, high = key[1].as_py(), key[-2].as_py(), key[-1].as_py()
    vectors, block = _unit(_matrix(cap["embedding"].combine_chunks())), cap["block"].to_numpy()
    left = np.flatnonzero(block == low)
    right = left if low == high else np.flatnonzero(block == high)
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= COSINE)
    a, b = left[a], right[b]
    once = a < b if low == high else slice(None)
    a, b = a[once], b[once]
    if len(a):
        first = ~_shared_before(cap["filters"].to_numpy(), a, b, own)
        a, b = a[first], b[first]
    copies, node = cap["copies"].to_numpy(), cap["node"]
    links = np.bincount(a, copies[b], len(copies)) + np.bincount(b, copies[a], len(copies))
    linked = np.flatnonzero(links)
    roots = _group_roots(a, b, len(copies))[linked]
    return pa.table([node.take(pa.array(linked)), node.take(pa.array(roots)), pa.array(links[linked].astype("int64"))], ["node", "root", "links"])


def _links(nodes: DataFrame, block_vectors: int) -> DataFrame:
    """node, root (a node of the same group) and links, from each two blocks of each cap."""
    # A power of two of short words for each half, so that few codes serve all labels.
    filters = F.count("*") * PASSED / CAP_VECTORS
    words = nodes.groupBy("label").agg(F.greatest(F.lit(2), F.pow(F.lit(2), F.round(F.log2(filters) / 2))).cast("int").alias("words"))
    passed = stored(_with_filters(nodes.join(words, "label")), "passed-filters").drop("words")
    cap = ["label", "filter"]
    sizes = passed.select("label", F.explode("filters").alias("filter")).groupBy(cap).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block_vectors).cast("int")
    members = passed.withColumn("filter", F.explode("filters")).join(sizes, cap).withColumn("blocks", blocks).drop("size")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return members.groupBy(*cap, "low", "high").applyInArrow(_compared, "node string, root string, links long")


def near_duplicate_vectors(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The links and the group of each row of ``vectors`` (vec_id, embedding, label).

    Returns vec_id, n_links (how many other vectors are at a cosine of 0.98 or
    more), component_id (the smallest vec_id of the group) and kept: whether
    the row stands for its group.
    """
    embedding = F.col("embedding")
    comparable = usable(embedding) & F.col("label").isNotNull()
    # The length is part of the label, as vectors of different lengths have no cosine.
    label = F.concat_ws(":", F.size("embedding"), "label")
    node = F.concat(F.hex(F.xxhash64(label, embedding)), F.hex(F.xxhash64(embedding, label)))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(comparable, node).alias("node"),
        F.when(comparable, label).alias("label"),
        F.when(comparable, embedding).alias("embedding"),
    )
    rows = stored(rows, "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.any_value("label").alias("label"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    )
    nodes = stored(nodes, "distinct-vectors")
    links = stored(_links(nodes, block_vectors), "vector-links")
    groups = connected(links.select(F.col("node").alias("a"), F.col("root").alias("b")))

    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    about = nodes.select("node", "copies").join(counted, "node", "left").join(groups, "node", "left")
    about = about.select("node", F.coalesce("group", "node").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = rows.select("row", "vec_id", "node").join(about, "node", "left").withColumn("group", F.coalesce("group", F.col("row").cast("string")))
    placed = stored(placed, "vector-groups")
    firsts = placed.groupBy("group").agg(F.min("vec_id").alias("component_id"), F.min("row").alias("first_row"))
    stays = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull() & (F.col("row") == F.col("first_row")))
    return placed.join(firsts, "group").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", stays.alias("kept"))
