"""Personal data in texts, and the words that give it away.

Four kinds of identifiers are found by their form: e-mail addresses, IP
addresses, payment cards and phone numbers.  Removing them isn't enough where
other words point to the same person or machine.  So the corpus tells how much
a word says about an identifier: of all documents with the word, the share
that have it beside that identifier.  Once this share leaves at most one bit of
doubt about which identifier is meant, and at least three independent
documents bear it out, the word discloses the identifier and is treated as
personal data too, wherever it stands.  Any run of letters or digits can be such
a word: short names and the digits of a customer's code as well.

Copies and near copies of one document repeat its words and don't count as
independent.  They are known by the smallest hashes of their word triples, most
of which near copies share.  A pair of identifier and word is borne out if, with
one of its documents and all that are like it set aside, and then another, some
document is left.  However many copies there are, they can't outweigh the others.

Null and empty texts have no spans.  Repeated rows each get theirs.  An empty
table stays empty.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Set
from functools import lru_cache
from random import Random
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.llm.storage import row_key, stored

#: In the order in which spans that start together are listed.
IDENTIFIERS = ("email", "ip", "card", "phone")
KINDS = (*IDENTIFIERS, "word")

#: The words on each side of an identifier that may be about it: up to so many of four letters or more, and so many in all.
NEARBY_LONG_WORDS, NEARBY_WORDS = 10, 60
#: Independent documents that must have a word beside an identifier.
LEAST_DOCUMENTS = 3
#: Smallest hashes kept of each document, and how many of them near copies share at least.
SKETCH_SIZE, LEAST_SHARED = 32, 12
#: Bits of doubt about the identifier that a disclosing word may leave.
MOST_DOUBT_BITS = 1.0
#: Up to so many disclosing words go to all executors; more are joined to the texts.
MOST_BROADCAST_WORDS = 100_000

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
_LONG = r"(?:\p{L}\p{M}*+){3}\p{L}"
#: Four letters or more, or what else there is of letters and digits; for Java's and Python's regular expressions.
WORD = rf"{_LONG}[\p{{L}}\p{{M}}]*+|(?:(?!{_LONG})[\p{{L}}\p{{M}}\p{{Nd}}])++"

Span = tuple[int, int, int]  # start, place of its kind in KINDS, end

_MAY_HOLD = re.compile(r"[0-9@]")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = regex.compile(WORD)
_LONG_WORD = regex.compile(_LONG)
#: Odd factors that turn one hash of a word triple into several.
_FACTORS = [np.uint64(Random(i).getrandbits(64) | 1) for i in range(SKETCH_SIZE)]


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        at = run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(value := part.lstrip("0")) < 4 and int(value or 0) < 256 for part in four):
                yield at, end
            at = end + 1


def passes_luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, found[0])) <= 15:
            yield found.span()


def identifiers(text: str) -> list[Span]:
    """The spans of all identifiers, by start and kind; each kind's spans don't overlap."""
    if not _MAY_HOLD.search(text):
        return []
    finders = (emails, ip_addresses, cards, phones)
    return sorted((start, kind, end) for kind, find in enumerate(finders) for start, end in find(text))


def words_among(text: str, words: Set[str], taken: list[Span]) -> list[Span]:
    """The spans of ``words`` outside the spans that are taken."""
    found = [m.span() for m in _WORD.finditer(text) if m[0].lower() in words]
    return [(a, len(IDENTIFIERS), b) for a, b in found if not any(start < b and a < end for start, _, end in taken)]


def _folded(text: str) -> str:
    """Lower case, with one form of the letter whose form depends on what follows it."""
    return text.lower().replace("ς", "σ")


@lru_cache(maxsize=1)
def quick_test(words: frozenset[str]) -> Callable[[str], bool]:
    """Whether a text can hold one of ``words``: a yes needs a closer look, a no is certain.

    One automaton looks for all words at once.  What goes on with another letter
    after a letter, or a digit after a digit, is only part of a word.
    """
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(_folded(word), len(_folded(word)))
    automaton.make_automaton()

    def goes_on(two: str) -> bool:
        return len(two) == 2 and (two.isalpha() or two.isdecimal())

    def may_hold(text: str) -> bool:
        text = _folded(text)
        ends = ((last + 1 - length, last) for last, length in automaton.iter(text))
        return any(not goes_on(text[last : last + 2]) and not goes_on(text[max(0, first - 1) : first + 1]) for first, last in ends)

    return may_hold


def _up_to_long_words(words: Iterable[str]) -> Iterator[str]:
    """The first words, up to the last of NEARBY_LONG_WORDS long ones."""
    n_long = 0
    for word in words:
        yield word
        n_long += bool(_LONG_WORD.match(word))
        if n_long == NEARBY_LONG_WORDS:
            return


def _nearby(text: str) -> Iterator[tuple[str, str]]:
    """(identifier, word beside it), each pair once."""
    pairs = set()
    if spans := identifiers(text):
        words = [*_WORD.finditer(text)]
        starts = [word.start() for word in words]
    for start, kind, end in spans:
        name = text[start:end].lower() if kind < 2 else "".join(filter(str.isdigit, text[start:end]))
        first, last = bisect_left(starts, start), bisect_left(starts, end)
        before = (word[0] for word in reversed(words[max(0, first - NEARBY_WORDS) : first]) if word.end() <= start)
        after = (word[0] for word in words[last : last + NEARBY_WORDS])
        pairs.update((f"{KINDS[kind]}:{name}", word.lower()) for side in (before, after) for word in _up_to_long_words(side))
    yield from pairs


def _sketch(text: str) -> list[int]:
    """The last byte of the smallest hash of the text's word triples, under each of several hashes."""
    words = text.split()
    triples = [crc32(" ".join(words[i : i + 3]).encode("utf-8", "replace")) for i in range(max(1, len(words) - 2))]
    hashes = np.array(triples, np.uint64)
    return [int((hashes * factor >> np.uint64(32)).min()) % 256 - 128 for factor in _FACTORS]


def _borne_out(near: DataFrame) -> DataFrame:
    """The pairs of ``near`` (identifier, word, sketch) with enough independent documents, and how many documents have them together."""
    pair = ["identifier", "word"]
    often = near.groupBy(*pair).agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_DOCUMENTS)
    often = stored(often, "pairs")
    left = near.join(often.select(*pair), pair, "left_semi")
    for _ in range(LEAST_DOCUMENTS - 1):
        one = left.groupBy(*pair).agg(F.min("sketch").alias("one"))
        shared = F.size(F.filter(F.zip_with("sketch", "one", lambda a, b: a == b), lambda same: same))
        left = stored(left.join(one, pair).where(shared < LEAST_SHARED).drop("one"), "others")
    return often.join(left.select(*pair).distinct(), pair)


def disclosing_words(texts: DataFrame, text: str) -> DataFrame:
    """The words (word) that give an identifier away, judged by all texts."""

    def pairs(batches):
        for part in (batch.slice(start, 1000) for batch in batches for start in range(0, len(batch), 1000)):
            found = []
            for value in part.column(0):
                own = value.as_py() or ""
                if near := [*_nearby(own)]:
                    sketch = _sketch(own)
                    found += [(identifier, word, sketch) for identifier, word in near]
            columns = [*zip(*found)] or [[], [], []]
            kinds = (pa.string(), pa.string(), pa.list_(pa.int8()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["identifier", "word", "sketch"])

    near = (
        texts.select(F.col(text).alias("text"))
        .where(F.col("text").rlike("[0-9@]"))
        .mapInArrow(pairs, "identifier string, word string, sketch array<tinyint>")
    )
    beside = _borne_out(stored(near, "nearby"))
    beside = stored(beside, "identifiers")
    candidates = beside.select("word").distinct()
    n_candidates = candidates.count()
    if not n_candidates:
        return candidates
    # Documents with each candidate; words are counted before they are shuffled.
    own_words = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})")))).alias("word"))
    known = F.broadcast(candidates) if n_candidates <= MOST_BROADCAST_WORDS else candidates
    documents = own_words.join(known, "word").groupBy("word").agg(F.count("*").alias("documents"))
    doubt = -F.log2(F.least(F.lit(1.0), F.col("together") / F.col("documents")))
    return stored(beside.join(documents, "word").where(doubt <= MOST_DOUBT_BITS).select("word").distinct(), "disclosing")


def _spans(words: frozenset[str] | None):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def spans(text: str | None, own_words: Set[str]) -> list[dict]:
        found = identifiers(text or "")
        if own_words:
            found = sorted(found + words_among(text or "", own_words, found))
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]

    if words is not None:

        @F.arrow_udf(SPANS)
        def found(texts: pa.Array) -> pa.Array:
            may_hold = quick_test(words) if words else lambda text: False
            values = (text.as_py() or "" for text in texts)
            return pa.array([spans(value, words if may_hold(value) else frozenset()) for value in values], kind)

    else:

        @F.arrow_udf(SPANS)
        def found(texts: pa.Array, own_words: pa.Array) -> pa.Array:
            return pa.array([spans(text.as_py(), frozenset(own.as_py() or ())) for text, own in zip(texts, own_words)], kind)

    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with a last column of spans: kind, start and end in code points.

    That column is called personal_data; one that is already called so gives way to it.
    """
    docs = docs.drop("personal_data")
    words = disclosing_words(docs, "text")
    if words.count() <= MOST_BROADCAST_WORDS:
        return docs.select("*", _spans(frozenset(r.word for r in words.collect()))(F.col("text")).alias("personal_data"))
    names = docs.columns
    keyed = docs.select(F.struct("*").alias("doc"), row_key(F.col("doc_id"), F.col("text")).alias("row"))
    own = keyed.select("row", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("doc.text"), F.lit(f"({WORD})")))).alias("word"))
    own = own.distinct().join(words, "word").groupBy("row").agg(F.collect_set("word").alias("words"))
    found = _spans(None)(F.col("doc.text"), F.col("words")).alias("personal_data")
    return keyed.join(own, "row", "left").select(*(F.col("doc").getField(name).alias(name) for name in names), found)


def without(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; overlapping spans become one."""

    @F.arrow_udf(T.StringType())
    def replaced(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts.to_pylist(), found.to_pylist()):
            if own:
                parts, end = [], 0
                for span in own:
                    if span["start"] >= end:
                        parts += [value[end : span["start"]], f"[{span['kind'].upper()}]"]
                    end = max(end, span["end"])
                value = "".join([*parts, value[end:]])
            out.append(value)
        return pa.array(out, pa.string())

    return replaced(text, spans)
