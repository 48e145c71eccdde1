"""Token counts of texts, from a shared table of frequent parts and worker caches.

Texts are cut at spaces into parts that a tokenizer encodes on their own.  The
lengths, in tokens, of the most frequent parts are worked out once and sent to
every executor as a table of fixed size; other parts are encoded where they
occur and remembered by the worker.  No part of a text is ever shuffled to be
counted; only each task's short list of its most frequent parts is.

Null texts count as empty: 0 bytes and 0 tokens.  Repeated rows each keep
their count.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.llm.tokens import TextEncoder, text_encoder

#: Entries of the table that is sent to all executors.
FREQUENT_PARTS = 50_000
#: Parts that a task reports; while counting, it holds no more than some hundred times as many.
PARTS_OF_A_TASK = 2_000

COUNTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


def frequent_parts(texts: DataFrame, text: str, most: int = FREQUENT_PARTS) -> list[str]:
    """The parts that occur most often in all texts, as far as the tasks' own lists tell.

    The choice only decides how fast texts are counted, never the counts.
    """

    def count(batches):
        times: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                times.update(TextEncoder.cut(value.as_py() or ""))
                if len(times) > 100 * PARTS_OF_A_TASK:
                    times = Counter(dict(times.most_common(50 * PARTS_OF_A_TASK)))
        top = [(part, n) for part, n in times.most_common(PARTS_OF_A_TASK) if len(part) < 80]
        yield pa.RecordBatch.from_pydict({"part": [p for p, _ in top], "n": [n for _, n in top]}, pa.schema([("part", pa.string()), ("n", pa.int64())]))

    found = texts.select(F.col(text).alias("text")).mapInArrow(count, "part string, n long")
    top = found.groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(most)
    return [r.part for r in top.collect()]


def token_counts(texts: DataFrame, text: str, tokenizer: str) -> Column:
    """A struct column for ``texts``: the UTF-8 bytes of a text and its tokens.

    ``tokenizer`` is a file of the tokenizers library that all executors can read.
    """
    encoder = text_encoder(tokenizer)
    parts = frequent_parts(texts, text)
    lengths = {part: len(ids) // 4 for part, ids in zip(parts, map(encoder.encode, parts))}
    shared = texts.sparkSession.sparkContext.broadcast(lengths)

    @F.arrow_udf(COUNTS)
    def counted(values: pa.Array) -> pa.Array:
        frequent, misses = shared.value, text_encoder(tokenizer)
        n_bytes, n_tokens = [], []
        for start in range(0, len(values), 500):
            own = [value or "" for value in values[start : start + 500].to_pylist()]
            cut = [TextEncoder.cut(text) for text in own]
            n_bytes += [len(text.encode("utf-8", "surrogatepass")) for text in own]
            n_tokens += [misses.length(parts, frequent) for parts in cut]
        return pa.StructArray.from_arrays([pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_bytes", "n_tokens"])

    return counted(F.col(text))
