"""Spelling variants of words, grouped under their most common form.

Two words are near each other if one inserted, deleted or replaced letter turns
one into the other.  A word's form is the most common near word, if that occurs
at least twice as often; following forms ends at the root of its group.

Near words come from composing automata.  The vocabulary is a minimised
acceptor; composed with a transducer that makes exactly one edit, and with the
acceptor again, it accepts just the pairs of near words.  Until the edit both
copies are in one state, and after it they must accept the same rest, which is
known at once where minimising has merged their states.

One automaton for the whole vocabulary would need one machine, so composition
is split by where it starts.  Parts begin with all words of two neighbouring
lengths.  A part that is too large is halved by where the edit may lie: either
the first half of the open letters is the same in both words, or the last.
Words that share the fixed letters start in the same state, and each such state
is a part of its own.  No pair is lost, however many words begin alike.

Null, empty and blank texts have no words.  Repeated rows count as often as they
occur.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

#: Latin letters, with those of Western European languages.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A form occurs at least so many times as often as its variant.
TIMES_AS_COMMON = 2
#: Words whose automaton one task composes.
LARGEST_PART = 8_000


class Acceptor:
    """The minimal automaton of sorted, distinct words.

    A state is known by its number; those after it have smaller ones.  Words
    that a state accepts are numbered in their order, so that ``size`` and the
    offset of each letter tell which word of the list a path leads to.
    """

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.size: list[int] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []  # letter: (offset, state)
        known: dict[tuple, int] = {}
        path: list[tuple[bool, list]] = [(False, [])]  # the last word's states, not yet merged with equal ones

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                state = known.setdefault((final, tuple(arcs)), len(self.final))
                if state == len(self.final):
                    self._add(final, arcs)
                letter, _ = path[-1][1][-1]
                path[-1][1][-1] = (letter, state)

        last = ""
        for word in words:
            shared = 0
            while shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
            close(shared)
            for letter in word[shared:]:
                path[-1][1].append((letter, None))
                path.append((False, []))
            path[-1] = (True, path[-1][1])
            last = word
        close(0)
        self._add(*path[0])

    def _add(self, final: bool, arcs: list[tuple[str, int]]) -> None:
        offsets, size = {}, int(final)
        for letter, state in arcs:
            offsets[letter] = (size, state)
            size += self.size[state]
        self.final.append(final)
        self.size.append(size)
        self.arcs.append(offsets)

    def common(self, a: int, b: int, i: int, j: int) -> list[tuple[int, int]]:
        """The words that both states accept, by their numbers after ``i`` and ``j``."""
        found, waiting = [], [(a, b, i, j)]
        while waiting:
            a, b, i, j = waiting.pop()
            if a == b:
                found.extend((i + k, j + k) for k in range(self.size[a]))
                continue
            if self.final[a] and self.final[b]:
                found.append((i, j))
            others = self.arcs[b]
            for letter, (offset, state) in self.arcs[a].items():
                if letter in others:
                    waiting.append((state, others[letter][1], i + offset, j + others[letter][0]))
        return found

    def one_edit_apart(self) -> set[tuple[int, int]]:
        """All pairs of words that one edit turns into each other, each in one order."""
        near: list[list[tuple[int, int]]] = []
        for state, arcs in enumerate(self.arcs):
            found = []
            for offset, after in arcs.values():
                found.extend((offset + i, offset + j) for i, j in near[after])  # the edit comes later
                found.extend(self.common(after, state, offset, 0))  # this letter is left out
            for (i, a), (j, b) in combinations(arcs.values(), 2):  # this letter is replaced
                found.extend(self.common(a, b, i, j))
            near.append(found)
        return {(min(pair), max(pair)) for pair in near[-1]}


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: how often each word occurs in the column text of ``docs``; only A-Z are lower-cased."""

    def counted(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                counts = Counter()
                for text in batch.column(0).slice(start, 1000).cast(pa.binary()):
                    counts.update(WORD.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))  # bytes know just A-Z
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(words: DataFrame, largest: int) -> DataFrame:
    """Each word with the key of every part that it belongs to."""
    left, right, short = F.col("left"), F.col("right"), F.col("short")
    open_letters = short - left - right
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("short"), F.lit(0).alias("left"), F.lit(0).alias("right"))
    ready = []
    while True:
        key = F.xxhash64(short, left, right, F.expr("left(word, left)"), F.expr("right(word, right)"))
        rows = rows.withColumn("part", key)
        sizes = rows.groupBy("part").agg(F.count("*").alias("size")).where("size > 1")
        rows = stored(rows.join(sizes, "part"), "spelling-parts")
        too_large = (F.col("size") > largest) & (open_letters > 1)
        ready.append(rows.where(~too_large).select("part", "word", "n"))
        rows = rows.where(too_large)
        if rows.isEmpty():
            break
        half = F.floor(open_letters / 2).cast("int")
        same = F.array(F.struct((left + half).alias("left"), right.alias("right")), F.struct(left.alias("left"), (short - left - half).alias("right")))
        rows = rows.select("word", "n", "short", F.explode(same).alias("same")).select("word", "n", "short", "same.*")
    parts = reduce(DataFrame.union, ready)
    # Small parts share an automaton; pairs across them are true as well.
    together = 1 + parts.count() // largest
    return parts.withColumn("part", F.pmod("part", F.lit(together)))


def near_words(words: DataFrame, largest_part: int = LARGEST_PART) -> DataFrame:
    """word, near and near_n for every near word of each of ``words`` (word, n), which are distinct."""

    def composed(part: pa.Table) -> pa.Table:
        counts = dict(zip(part["word"].to_pylist(), part["n"].to_pylist()))
        own = sorted(counts)
        pairs = [(own[a], own[b]) for i, j in Acceptor(own).one_edit_apart() for a, b in ((i, j), (j, i))]
        columns = [[a for a, _ in pairs], [b for _, b in pairs], [counts[b] for _, b in pairs]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

    found = _parts(words, largest_part).groupBy("part").applyInArrow(composed, "word string, near string, near_n long")
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root for all words of ``forms`` (word, form) that have a form; each round doubles the way covered."""
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every common enough word of ``docs`` (text), with its form and its group.

    Returns word, n (how often it occurs), n_near (how many near words it has),
    form and form_n (the most common near word, the first in order of code
    points among equals; null if it isn't common enough) and root (where
    following forms ends; the word itself without a form).
    """
    counts = word_counts(docs).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))
    words = stored(counts, "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best"))
    common_enough = F.col("best.near_n") >= TIMES_AS_COMMON * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common_enough, F.col("best.near")).alias("form"),
            F.when(common_enough, F.col("best.near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
