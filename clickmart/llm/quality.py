"""Quality measures of texts and a short-circuit cascade of quality rules.

A word is a run of characters other than space, tab and the line-break
characters U+000A to U+000D.  Every rule looks at one property of a text and
rejects it or lets it pass; a text is kept if no rule rejects it.  Since the
verdict doesn't depend on the order of the rules, they run in the order that
saves most time: :func:`order_rules` measures on a sample what each rule costs
and how much it rejects, and the cascade tries the rule with the most
rejections per second first and stops at the first rejection.

Null and empty texts have no words, so that all measures are 0 and the first
rule rejects them.  Repeated rows get the same result each.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_WORD_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_CAPITAL_SHARE = 0.5
MAX_SHARE_IN_REPEATED_LINES = 0.3
WORD_LENGTHS = (2.0, 15.0)
MIN_SHARE_OF_WORDS_WITH_LETTERS = 0.7

#: Share of the rows that the order of the rules is estimated on.
SAMPLE_FRACTION = 0.01

_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_SMALL = re.compile(r"[a-zß-öø-ÿ]")


class Text:
    """A text whose measures are taken when first asked for, and only once."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()  # bytes.split knows just these six spaces

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside any run of three that occurs twice or more."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times, covered, end = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


def _few_words(t: Text) -> bool:
    return len(t.words) < MIN_WORDS


def _repeats_itself(t: Text) -> bool:
    return 100 * t.repeated_words > MAX_REPEATED_WORD_PERCENT * len(t.words)


def _symbols(t: Text) -> bool:
    return t.symbols > MAX_SYMBOLS_PER_WORD * len(t.words)


def _capitals(t: Text) -> bool:
    capitals = len(_CAPITALS.findall(t.text))
    return capitals > MAX_CAPITAL_SHARE * (capitals + len(_SMALL.findall(t.text)))


def _repeated_lines(t: Text) -> bool:
    if not t.repeated_lines:
        return False
    once = sum(map(len, set(t.lines)))
    total = sum(map(len, t.lines))
    return total - once > MAX_SHARE_IN_REPEATED_LINES * total


def _odd_word_lengths(t: Text) -> bool:
    shortest, longest = WORD_LENGTHS
    return not shortest * len(t.words) <= t.word_chars <= longest * len(t.words)


def _few_letters(t: Text) -> bool:
    with_letters = sum(not word.isdigit() and any(c > 64 and c != 124 for c in word) for word in t.words)
    return with_letters < MIN_SHARE_OF_WORDS_WITH_LETTERS * len(t.words)


BASE_RULES = (Rule("few_words", _few_words), Rule("repeats_itself", _repeats_itself))
CONTENT_RULES = (
    Rule("symbols", _symbols),
    Rule("capitals", _capitals),
    Rule("repeated_lines", _repeated_lines),
    Rule("odd_word_lengths", _odd_word_lengths),
    Rule("few_letters", _few_letters),
)

MEASURES = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
)


def order_rules(texts: DataFrame, text: str, rules: Sequence[Rule], fraction: float = SAMPLE_FRACTION) -> list[Rule]:
    """The rules by rejections per second on a sample of the rows, best first.

    The sample's texts stay on the executors; the driver gets two sums for each rule.
    Rules that reject nothing there come last, cheapest first.
    """

    def measure(batches):
        spent, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for value in batch.column(0):
                for i, rule in enumerate(rules):
                    fresh = Text(value.as_py())  # so that each rule pays for the measures that it needs
                    began = time.perf_counter()
                    rejected[i] += rule.rejects(fresh)
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": [*range(len(rules))], "spent": spent, "rejected": rejected})

    sample = texts.select(F.col(text).alias("text")).sample(fraction, seed=1)
    found = {
        r.rule: (r.spent, r.rejected)
        for r in sample.mapInArrow(measure, "rule long, spent double, rejected long")
        .groupBy("rule")
        .agg(F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected"))
        .collect()
    }

    def worth(i: int) -> tuple[float, float]:
        spent, rejected = found.get(i, (0.0, 0))
        return (-rejected / max(spent, 1e-9), spent)

    return [rules[i] for i in sorted(range(len(rules)), key=worth)]


def passes(text: Text, rules: Sequence[Rule]) -> bool:
    """Whether no rule rejects the text; rules after the first rejection don't run."""
    return not any(rule.rejects(text) for rule in rules)


def quality_measures(text: Column, rules: Sequence[Rule] = CONTENT_RULES) -> Column:
    """A struct of the measures of a text and the verdict on it.

    ``base_failed`` says that the text has fewer than 50 words or that over
    half its words lie in repeated runs of three; ``kept`` that neither this
    nor any of ``rules``, tried in the given order, rejects it.
    """

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            t = Text(value.as_py())
            base_failed = not passes(t, BASE_RULES)
            rows.append(
                {
                    "n_words": len(t.words),
                    "word_chars": t.word_chars,
                    "n_symbols": t.symbols,
                    "n_dup_lines": t.repeated_lines,
                    "n_repeat_words": t.repeated_words,
                    "base_failed": base_failed,
                    "kept": not base_failed and passes(t, rules),
                }
            )
        return pa.array(rows, pa.struct([(f.name, pa.bool_() if f.name in ("base_failed", "kept") else pa.int64()) for f in MEASURES]))

    return measured(text)


def keeps(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether the cascade over the base rules and ``rules`` keeps a text, with no work beyond that."""

    @F.arrow_udf(T.BooleanType())
    def kept(texts: pa.Array) -> pa.Array:
        return pa.array([passes(Text(value.as_py()), rules) for value in texts], pa.bool_())

    return kept(text)
