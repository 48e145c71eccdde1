"""Stretches of words that repeat with a period, such as looping menus or stuck generators.

A run is a stretch of words in which every word equals the one a period later,
at least four periods and six words long, and as long as it can be.  Its
period is the smallest one.  Without the words after each run's first period,
the text says everything once.

Runs are found by convolution of blocks.  At each scale, words are cut into
blocks of a power of two.  The squared differences between a block and each
place in the window after it add up to zero only where the block occurs again;
all the sums of a window take one exact integer convolution, by a
number-theoretic transform.  A run with a period from one to two block lengths
holds at least two neighbouring blocks that recur at the distance of its
period.  Such distances are extended word by word, over one block at most on
either side.  Sums are exact modulo a prime, and the extension compares the
words themselves, so no run is missed or made up.

Many short documents share one convolution; marks that occur nowhere else keep
them apart.  Null, empty and blank texts have no runs.  Repeated rows and ids
are treated row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import count
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_WORDS, LEAST_PERIODS = 6, 4

#: A prime with roots of unity for all sizes up to 2**20; a sum of 128 products stays exact in double precision.
PRIME, PRIMITIVE_ROOT = 7 * 2**20 + 1, 3
LARGEST_BLOCK = 2**19
DIRECT = 128
#: Words of one convolution and bytes of text taken together; they bound memory, not the length of a text.
SLICE_WORDS, TOGETHER_BYTES = 2**16, 2_000_000


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, in place; multiples of it become 0 or the prime itself."""
    x -= np.floor(x * (1 / PRIME)) * PRIME
    return x


@lru_cache(maxsize=64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The powers of a root of unity of the given order."""
    root = pow(PRIMITIVE_ROOT, (PRIME - 1) // size * (size - 1 if inverse else 1), PRIME)
    powers = np.ones(1)
    while len(powers) < size:
        powers = np.concatenate([powers, _reduced(powers * pow(root, len(powers), PRIME))])
    return powers


@lru_cache(maxsize=64)
def _factors(rows: int, columns: int, size: int, inverse: bool) -> np.ndarray:
    """root ** (row * column), for a root of unity of order ``size``."""
    return _powers(size, inverse)[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; the inverse leaves out the division by the size."""
    size = x.shape[-1]
    if size <= DIRECT:
        return _reduced(x @ _factors(size, size, size, inverse))
    rest = size // DIRECT
    columns = _reduced(_factors(DIRECT, DIRECT, DIRECT, inverse) @ x.reshape(-1, DIRECT, rest))
    columns = _reduced(columns * _factors(DIRECT, rest, size, inverse))
    return transform(columns, inverse).swapaxes(1, 2).reshape(x.shape)


def recurring_blocks(words: np.ndarray, block: int, ahead: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Each place where a block of words recurs, as (number of the block, distance in words).

    Distances from ``ahead`` to ``ahead + 1`` block lengths are covered.
    """
    blocks = -(-len(words) // block)
    padded = np.full((blocks + ahead + 1) * block, words.max(initial=0) + 1.0)
    padded[: len(words)] = words
    own = padded.reshape(-1, block)
    squares = np.concatenate([[0.0], np.cumsum(_reduced(padded * padded))])
    size, found = 2 * block, []
    backwards, odd = -np.arange(size) % size, np.arange(size) % 2 == 1
    per_slice = max(1, SLICE_WORDS // block)
    for first in range(0, blocks, per_slice):
        n = min(per_slice, blocks - first)
        spread = np.zeros((n + ahead + 1, size))
        spread[:, :block] = own[first : first + n + ahead + 1]
        spread = transform(spread)
        window = spread[ahead : ahead + n] + np.where(odd, PRIME - spread[ahead + 1 :], spread[ahead + 1 :])
        products = transform(_reduced(spread[:n, backwards] * window), inverse=True)[:, :block]
        products = _reduced(products * pow(size, -1, PRIME))
        starts = (np.arange(first, first + n) * block)[:, None]
        places = starts + ahead * block + np.arange(block)
        sums = squares[starts + block] - squares[starts] + squares[places + block] - squares[places]
        sums = _reduced(sums + 2 * (PRIME - products))
        row, distance = np.nonzero((sums == 0) | (sums == PRIME))
        found.append((row + first, distance + ahead * block))
    return tuple(np.concatenate(part) for part in zip(*found))


def _inside(runs: list[tuple[int, int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each stretch lies within one of the runs."""
    if not runs:
        return np.zeros(len(starts), bool)
    begin, length, _ = np.array(sorted(runs)).T
    furthest = np.concatenate([[-1], np.maximum.accumulate(begin + length)])
    return furthest[np.searchsorted(begin, starts, "right")] >= ends


def _extended(words: np.ndarray, start: int, end: int, period: int) -> Iterator[tuple[int, int, int]]:
    """The long enough runs of one period that begin between two places."""
    end = min(end, len(words) - period)
    same = np.concatenate([[False], words[start:end] == words[start + period : end + period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if last - first + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
            yield start + first, last - first + period, period


def _runs_at(words: np.ndarray, block: int, ahead: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The runs with a period from ``ahead`` to ``ahead + 1`` block lengths; ``known`` has all shorter periods."""
    number, distance = recurring_blocks(words, block, ahead)
    order = np.lexsort((number, distance))
    number, distance = number[order], distance[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(distance) != 0) | (np.diff(number) != 1)])) if len(number) else number
    first, period, neighbours = number[new], distance[new], np.diff([*new, len(number)])
    # A run has room for so many whole blocks that recur.
    enough = neighbours >= (np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period - block + 1) // block
    first, period, neighbours = first[enough], period[enough], neighbours[enough]
    # Within a run of a shorter period, a longer one is its multiple.
    fresh = ~_inside(known, first * block, (first + neighbours) * block + period)
    found = set()
    for i, n, q in zip(first[fresh].tolist(), neighbours[fresh].tolist(), period[fresh].tolist()):
        found.update(_extended(words, max(0, (i - 1) * block), (i + n + 1) * block, q))
    found = sorted(found)
    starts, ends = np.array([r[0] for r in found]), np.array([r[0] + r[1] for r in found])
    return [run for run, old in zip(found, _inside(known, starts, ends)) if not old]


def periodic_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as numbers of its words: (start, length, period), by start and period."""
    longest_first = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    mark = 1 + max((int(text.max(initial=0)) for text in texts), default=0)
    lengths = np.array([len(texts[i]) for i in longest_first])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    words = np.concatenate([part for n, i in enumerate(longest_first) for part in (texts[i], [mark + n])] or [[]]).astype(np.int64)
    runs, block = [], 1
    while (long := np.count_nonzero(lengths >= max(LEAST_WORDS, LEAST_PERIODS * block))) > 0:
        for ahead in range(1, 2 if block < LARGEST_BLOCK else 1 + lengths[0] // (LEAST_PERIODS * block)):
            runs += _runs_at(words[: starts[long]], block, ahead, runs)
        if block == LARGEST_BLOCK:
            break
        block *= 2
    found = [[] for _ in texts]
    for start, length, period in sorted(runs, key=lambda run: (run[0], run[2])):
        place = np.searchsorted(starts, start, "right") - 1
        found[longest_first[place]].append((start - int(starts[place]), length, period))
    return found


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words)


def find_repeats(docs: DataFrame) -> DataFrame:
    """The runs of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, runs (start, length and period in words, by start
    and period), strongest (the run with the most periods; of equal ones, the
    first with the smallest period; null without runs) and collapsed: the words
    joined by single spaces, without those that a run repeats.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("strongest", run), ("collapsed", pa.string())]
    )

    def read(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        number = defaultdict(count().__next__)
        runs = periodic_runs([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts])
        named = [[dict(zip(("start", "length", "period"), one)) for one in own] for own in runs]
        best = [one and dict(zip(("start", "length", "period"), one)) for one in map(_strongest, runs)]
        collapsed = pa.array(map(_without_repeats, texts, runs), pa.binary()).cast(pa.string())
        columns = [pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()), pa.array(named, pa.list_(run)), pa.array(best, run), collapsed]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def read_all(batches):
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                own = text.as_py() or b""
                ids.append(doc_id.as_py())
                texts.append(own.split())  # bytes know just the six ASCII spaces
                size += len(own)
                if size >= TOGETHER_BYTES:
                    yield read(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield read(ids, texts)

    found = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, strongest struct<start:long,length:long,period:long>, collapsed string"
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(read_all, found)
