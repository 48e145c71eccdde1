"""Token ids of a corpus in compact files, in the order of the document ids.

The files are Parquet folders, so that Spark commits them whole on any store
it can reach.  Each row is a segment: some documents in full, about a million
ids, in blocks of a fixed size.  A block's ids are unsigned 32-bit integers
turned into byte planes (all lowest bytes, then all second bytes, and so on);
each plane is compressed with zstandard on its own.  High planes are nearly
all zero and shrink to nothing.  The segment's chunk index gives the length of
each compressed plane, so one block can be read without the others.

| Column | Meaning |
|---|---|
| shard, segment | place in the order of the corpus |
| n_ids | ids in the segment |
| block_size | ids in a block; the last one may be shorter |
| planes | the compressed planes, block by block, lowest byte first |
| plane_lengths | the chunk index: bytes of each plane in ``planes`` |
| doc_ids, doc_lengths | the segment's documents and the ids of each |

Null and empty texts are a single end token.  Null document ids come first.
Repeated rows are each written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.tokens import text_encoder

BLOCK_SIZE = 65_536
SEGMENT_IDS = 1_000_000

SEGMENT = pa.schema(
    [
        ("shard", pa.int64()),
        ("segment", pa.int64()),
        ("n_ids", pa.int64()),
        ("block_size", pa.int64()),
        ("planes", pa.binary()),
        ("plane_lengths", pa.list_(pa.int64())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
    ]
)
SEGMENT_COLUMNS = (
    "shard long, segment long, n_ids long, block_size long, planes binary, "
    "plane_lengths array<long>, doc_ids array<long>, doc_lengths array<long>"
)


def to_planes(ids: np.ndarray, block_size: int = BLOCK_SIZE) -> tuple[bytes, list[int]]:
    """Compressed byte planes of unsigned 32-bit ids, and the length of each plane."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    planes = [
        squeeze(plane.tobytes())
        for start in range(0, len(ids), block_size)
        for plane in ids[start : start + block_size].astype("<u4").view("u1").reshape(-1, 4).T
    ]
    return b"".join(planes), [len(plane) for plane in planes]


def from_planes(planes: bytes, lengths: list[int]) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    unpack, ends = zstandard.ZstdDecompressor().decompress, np.cumsum([0, *lengths])
    raw = [np.frombuffer(unpack(planes[a:b]), "u1") for a, b in zip(ends, ends[1:])]
    blocks = [np.stack(raw[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, partitions: int | None = None) -> None:
    """Encode the texts of ``docs`` (doc_id, text), each followed by ``end_id``, and write them to ``path``.

    Rows are sorted over all files by document id; rows that share an id are
    told apart by a hash of their text.
    """
    end = end_id.to_bytes(4, "little")

    def segments(batches) -> Iterator[pa.RecordBatch]:
        shard, encoder, number = TaskContext.get().partitionId(), text_encoder(tokenizer), 0
        doc_ids, ids, held = [], [], 0

        def segment() -> pa.RecordBatch:
            planes, lengths = to_planes(np.frombuffer(b"".join(ids), "<u4"))
            row = (shard, number, held, BLOCK_SIZE, planes, lengths, [*doc_ids], [len(x) // 4 for x in ids])
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, SEGMENT)], schema=SEGMENT)

        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                for doc_id, text in zip(*(column.to_pylist() for column in part.columns[:2])):
                    own = encoder.encode(text or "")
                    doc_ids.append(doc_id)
                    ids.append(own + end)
                    held += len(own) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield segment()
                        doc_ids, ids, held, number = [], [], 0, number + 1
        encoder.forget()
        if doc_ids:
            yield segment()

    spark = docs.sparkSession
    ranges = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("part"))
        .repartitionByRange(ranges, "doc_id", "part")
        .sortWithinPartitions("doc_id", "part")
        .select("doc_id", "text")
        .mapInArrow(segments, SEGMENT_COLUMNS)
        .write.option("compression", "uncompressed")
        .parquet(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is that of the document's ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(SEGMENT_COLUMNS).parquet(path)
    sizes = store.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = F.coalesce(F.sum("shard_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.select("shard", before.alias("shard_start"))  # a row for each task that wrote
    ahead = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        store.select("shard", "segment", "n_ids")
        .withColumn("ahead", F.coalesce(F.sum("n_ids").over(ahead), F.lit(0)))
        .join(shards, "shard")
        .select("shard", "segment", (F.col("shard_start") + F.col("ahead")).alias("segment_start"))
    )

    def documents(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = from_planes(row["planes"], row["plane_lengths"])
                ends = np.cumsum([0, *row["doc_lengths"]])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "shard": pa.array([row["shard"]] * len(row["doc_ids"]), pa.int64()),
                        "segment": pa.array([row["segment"]] * len(row["doc_ids"]), pa.int64()),
                        "place": pa.array(ends[:-1], pa.int64()),
                        "n_tokens": pa.array(row["doc_lengths"], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.int64()),
                    }
                )

    read = store.select("shard", "segment", "planes", "plane_lengths", "doc_ids", "doc_lengths").mapInArrow(
        documents, "doc_id long, shard long, segment long, place long, n_tokens long, ids_crc32 long"
    )
    return read.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
