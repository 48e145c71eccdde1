"""Packing of tokenized documents into sequences of one length.

A document's ids are cut into full sequences and a rest.  Each task deals its
rests into randomised groups, and packs every group on its own by first-fit
decreasing: the longest rest first, each into the first sequence with room for
it, which a tournament tree over the room left finds in logarithmic time.
What the emptiest sequences of a group hold is then cut up to fill the gaps in
the others, so that hardly any padding is left.

A group holds a bounded number of rests, so memory doesn't grow with the
input, and no document is shuffled.

Null and empty texts are a single end token.  Repeated rows are packed each on
its own.  An empty table gives no pieces.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.tokens import text_encoder

#: Rests packed together, and groups that a task fills side by side.
GROUP_SIZE = 4_096
OPEN_GROUPS = 4
#: Gaps below this many tokens, as first fit leaves them, are padded.
SMALLEST_FILL = 16

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(slots=True)
class Piece:
    """Part of a document: ``length`` ids from ``start`` on, as bytes in ``ids``."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: 4 * length], self.ids[4 * length :]
        return Piece(self.doc_id, self.start, head, self.doc_tokens), Piece(self.doc_id, self.start + length, tail, self.doc_tokens)


class RoomTree:
    """A tournament tree: each node has the most room left in any bin below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put an item into the first bin with room for it; returns the bin."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        bin_ = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return bin_


def first_fit_decreasing(sizes: list[int], room: int) -> list[int]:
    """The bin of each item; no size may exceed ``room``."""
    tree = RoomTree(len(sizes), room)
    bins = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins[i] = tree.take(sizes[i])
    return bins


def pack_group(rests: list[Piece], room: int) -> list[list[Piece]]:
    """Sequences of at most ``room`` ids that hold all rests, some of them cut."""
    if not rests:
        return []
    sequences: list[list[Piece]] = []
    for piece, bin_ in zip(rests, first_fit_decreasing([p.length for p in rests], room)):
        sequences += [[] for _ in range(bin_ + 1 - len(sequences))]
        sequences[bin_].append(piece)
    left = [room - sum(p.length for p in own) for own in sequences]
    order = sorted(range(len(sequences)), key=lambda i: left[i])  # the fullest first
    gaps = [i for i in order if left[i] >= SMALLEST_FILL]
    free = sum(left[i] for i in gaps)
    while free >= room:  # the others can take in what the emptiest sequence holds
        free -= room
        emptiest = gaps.pop()
        loose, sequences[emptiest], left[emptiest] = sequences[emptiest], [], room
        while loose:
            piece, into = loose.pop(), gaps[-1]
            if piece.length > left[into]:
                piece, tail = piece.cut(left[into])
                loose.append(tail)
            sequences[into].append(piece)
            left[into] -= piece.length
            if not left[into]:
                gaps.pop()
    return [own for own in sequences if own]


def pack_pieces(documents: Iterable[tuple[int | None, bytes]], room: int, seed: int) -> Iterator[list[Piece]]:
    """Sequences for a stream of (document id, its ids as bytes)."""
    deal, groups = random.Random(seed), [[] for _ in range(OPEN_GROUPS)]
    for doc_id, ids in documents:
        whole = Piece(doc_id, 0, ids, len(ids) // 4)
        full = whole.length - whole.length % room
        for start in range(0, full, room):
            yield [Piece(doc_id, start, ids[4 * start : 4 * (start + room)], whole.doc_tokens)]
        if full < whole.length:
            group = deal.choice(groups)
            group.append(whole.cut(full)[1])
            if len(group) == GROUP_SIZE:
                yield from pack_group(group, room)
                group.clear()
    yield from pack_group([piece for group in groups for piece in group], room)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = 2048) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text), each followed by ``end_id``, into sequences of ``room`` ids.

    One row for each piece: whose it is, where it starts in its document and
    its ids as little-endian unsigned 32-bit integers; the length of the whole
    document; its sequence and its place there.  A sequence's pieces follow on
    each other from 0 on.  Equal input files give equal sequences.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        task, encoder = TaskContext.get().partitionId(), text_encoder(tokenizer)

        def documents():
            for batch in batches:
                for start in range(0, len(batch), 200):
                    part = batch.slice(start, 200)
                    for doc_id, text in zip(*(column.to_pylist() for column in part.columns)):
                        yield doc_id, encoder.encode(text or "") + end
            encoder.forget()

        rows, held = [], 0
        for number, sequence in enumerate(pack_pieces(documents(), room, seed=task)):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, (task << 40) + number, offset))
                offset += p.length
            held += offset
            if held > 1_000_000:
                yield as_batch(rows)
                rows, held = [], 0
        yield as_batch(rows)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in PIECES.split(", ")]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
