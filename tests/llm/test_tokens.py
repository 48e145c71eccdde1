"""Packing, the token store and token counts, against the tokenizers library on whole texts."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import SCHEMA, documents
from tokenizers import Tokenizer

from clickmart.llm.packing import first_fit_decreasing, pack_documents, pack_pieces
from clickmart.llm.token_counts import token_counts
from clickmart.llm.token_store import from_planes, read_token_store, to_planes, write_token_store
from clickmart.llm.tokens import text_encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name, text):
    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_parts_give_the_ids_of_the_whole_text(name):
    library = Tokenizer.from_file(path(name))

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("aZé ñ'.,s\n\t5½<|> ́語Σ"), max_size=30))
    def same(text):
        assert [*np.frombuffer(text_encoder(path(name)).encode(text), "<u4")] == library.encode(text, add_special_tokens=False).ids

    same()


@given(st.lists(st.integers(0, 2**32 - 1), max_size=50), st.integers(1, 9))
def test_planes_round_trip(ids, block):
    planes, lengths = to_planes(np.array(ids, "<u4"), block)
    assert [*from_planes(planes, lengths)] == ids


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing(sizes):
    room, plain = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_ = next((b for b, left in enumerate(room) if left >= sizes[i]), len(room))
        room += [20] * (bin_ == len(room))
        room[bin_] -= sizes[i]
        plain[i] = bin_
    assert first_fit_decreasing(sizes, 20) == [plain[i] for i in range(len(sizes))]


@given(st.lists(st.integers(1, 300), max_size=80))
def test_sequences_hold_every_id_once(lengths):
    sequences = [*pack_pieces(((i, bytes([i]) * 4 * n) for i, n in enumerate(lengths)), 64, seed=0)]
    assert all(sum(p.length for p in own) <= 64 for own in sequences)
    found = defaultdict(list)
    for p in (p for own in sequences for p in own):
        found[p.doc_id] += range(p.start, p.start + p.length)
    assert {i: sorted(own) for i, own in found.items()} == {i: [*range(n)] for i, n in enumerate(lengths)}


def test_packed_documents(spark):
    docs = documents(spark)
    pieces = pack_documents(docs, path(FILES[1]), end_id=1, room=256).collect()
    texts = Counter()
    for r in docs.collect():
        texts[r.doc_id] += len(whole(FILES[1], r.text)) + 1
    held = Counter()
    for p in pieces:
        held[p.doc_id] += p.length
        assert p.length == len(p.ids) // 4
    assert held == texts
    assert pack_documents(spark.createDataFrame([], SCHEMA), path(FILES[1]), 1).count() == 0


def test_store_gives_back_what_was_written(spark, scratch_dir):
    docs = documents(spark)
    write_token_store(docs, f"{scratch_dir}/store", path(FILES[0]), end_id=2, partitions=3)
    found = sorted(read_token_store(spark, f"{scratch_dir}/store").collect(), key=lambda r: r.start)
    ids = [(r.doc_id, [*whole(FILES[0], r.text), 2]) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (i, len(own), zlib.crc32(np.array(own, "<u4").tobytes())) for i, own in ids
    )
    assert [r.doc_id for r in found] == sorted((i for i, _ in ids), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    write_token_store(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none", path(FILES[0]), end_id=2)
    assert read_token_store(spark, f"{scratch_dir}/none").count() == 0


def test_counts(spark):
    docs = documents(spark)
    found = docs.select("doc_id", token_counts(docs, "text", path(FILES[0])).alias("n")).select("doc_id", "n.*").collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, len((r.text or "").encode()), len(whole(FILES[0], r.text))) for r in docs.collect())
