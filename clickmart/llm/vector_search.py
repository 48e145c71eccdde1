"""Nearest neighbours by cosine, through multi-index hashing of binary codes.

Vectors become codes of one bit a dimension: the signs after a rotation that is
learned, on a bounded sample, to lose as little as possible by the rounding.
Near vectors differ in few bits.  Codes are cut into four strings, and the
codes of each block of vectors are indexed by each string.  Two codes within a
radius of r bits agree in one string up to r / 4 bits, so looking up the values
around a query's four strings finds every code within the radius.  These
candidates are ranked by their cosine, on the original vectors in double
precision.

Queries and vectors meet in blocks of bounded size, so memory stays the same
however many there are.  Should a block hold fewer than the wanted number of
codes within the radius, all its vectors are ranked.

Vectors that are null, zero, or hold null or non-finite components take no
part.  Repeated ids are candidates for one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

#: Vectors that the rotation is fitted on, at most.
SAMPLE = 10_000
STRINGS = 4
#: Share of a code's bits within which all codes are found.
RADIUS = 0.46
QUERY_BLOCK, VECTOR_BLOCK = 4_096, 16_384


def learned_rotation(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Iterative quantisation: turn the principal axes until the signs fit the vectors best."""
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    turned = sample @ axes.T
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(len(axes), len(axes))))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
        rotation = (u @ v).T
    return axes.T @ rotation


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The code of each vector as STRINGS numbers, one for each string of bits."""
    bits = vectors @ rotation > 0
    return np.stack([part @ (1 << np.arange(part.shape[1], dtype=np.uint64)) for part in np.array_split(bits.astype(np.uint64), STRINGS, axis=1)], 1)


class CodeIndex:
    """The codes of a block of vectors, indexed by each of their strings."""

    def __init__(self, own: np.ndarray):
        self.own = own
        self.strings = []
        for column in own.T:
            values, counts = np.unique(column, return_counts=True)
            self.strings.append((values, counts, np.argsort(column, kind="stable")))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.own), bool)
        for value, (values, counts, places) in zip(code, self.strings):
            near = np.bitwise_count(values ^ value) <= radius // STRINGS
            found[places[np.repeat(near, counts)]] = True
        candidates = np.flatnonzero(found)
        return candidates[np.bitwise_count(self.own[candidates] ^ code).sum(axis=1) <= radius]


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, radius: float = RADIUS) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Returns query_id, rank from 1, vec_id and score, the cosine; ties go to the
    smaller vec_id.  A row is never its own neighbour.
    """
    usable_rows = vectors.where(usable(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        is_query.alias("is_query"),
    )
    rows = stored(usable_rows, "vectors")
    sample = rows.select("embedding").orderBy(F.xxhash64("row")).limit(SAMPLE).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.array([r.embedding for r in sample])
    rotation = learned_rotation(fitted / np.abs(fitted).max(axis=1, keepdims=True))
    bits = round(radius * rotation.shape[1])

    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks, query_blocks = 1 + n_rows // VECTOR_BLOCK, 1 + n_queries // QUERY_BLOCK
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    left = rows.where("is_query").select("row", "vec_id", "embedding", block(query_blocks).alias("query_block"), every(row_blocks, "block"))
    right = rows.select("row", "vec_id", "embedding", block(row_blocks).alias("block"), every(query_blocks, "query_block"))

    def search(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(found(queries, own), columns=["query_row", "query_id", "vec_id", "score"])

    def found(queries: pd.DataFrame, own: pd.DataFrame) -> Iterator[tuple[int, int, int, float]]:
        if queries.empty or own.empty:
            return
        vectors, asked = np.stack(own["embedding"]), np.stack(queries["embedding"])
        index, asked_codes = CodeIndex(codes(vectors, rotation)), codes(asked, rotation)
        norms, ids, own_rows = np.sqrt((vectors * vectors).sum(axis=1)), own["vec_id"].to_numpy(), own["row"].to_numpy()
        for row, query_id, query, code in zip(queries["row"], queries["vec_id"], asked, asked_codes):
            near = index.within(code, bits)
            near = near[own_rows[near] != row]
            if len(near) < k:
                near = np.flatnonzero(own_rows != row)
            scores = (vectors[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query * query).sum()))
            for i in np.lexsort((ids[near], -scores))[:k]:
                yield row, query_id, ids[near[i]], scores[i]

    best = (
        left.groupBy("query_block", "block")
        .cogroup(right.groupBy("query_block", "block"))
        .applyInPandas(search, "query_row long, query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
