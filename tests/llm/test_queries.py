"""The operators as applied to whole tables, each compared with the plainest way to its columns."""

import hashlib
import os
import re
import struct
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from rows import documents, prose
from tokenizers import Tokenizer

from clickmart.llm import personal_data, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}

# Made up for this test; nobody has these addresses and numbers.
PRIVATE = [
    "Mail a.b@example.org. or @x, a@b, a@b.c.d@e.f; hosts 10.0.0.1, 1.2.3.4.5.6.7.8, 256.1.1.1 and 0001.2.3.004",
    "Card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 1234-5678 or +1 2, v1.2.3.4@host.example",
    "0" * 5000 + "1.2.3.4 +12345678901234567 İstanbul BİLGİ. नमस्ते, हिन्दी. ΑΣ'Α",
]
URLS = ["http://a.Example.org/es/1", "https://example.org/en/12?q=/es/", "x://org", "http://org/", "http://b.com/fr/x", "http://com/de/", "http://xcom/de/", "http://b.com/d", "nothing", "", None, "http://", "http://.com/de/#", "HTTP://A.ORG//b://c/"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    more = [(50 + i, text, "web", "x") for i, text in enumerate(PRIVATE)]
    more += [(60, "\n".join(["a # line", "a # line", " ", " ", "other"] * 20), None, "x"), (61, prose(9, 60) + "<|>", "web", "x")]
    docs = documents(spark)
    docs.union(spark.createDataFrame(more, docs.schema)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*enumerate(URLS), (99, URLS[0])], "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def rows(df):
    return Counter(map(tuple, df.collect()))


def checksum(ids):
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


def token_ids(name, text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text, add_special_tokens=False).ids


def test_near_duplicate_groups(spark, folder, texts):
    found = Counter((r.doc_id, r.n_shingles) for r in queries.near_duplicate_groups(spark, folder).collect())
    words = [(i, WORD.findall(text.translate(UPPER))) for i, text, _ in texts]
    assert found == Counter((i, len({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))}) if own else 0) for i, own in words)


def test_packed_sequences(spark, folder, texts):
    pieces = queries.packed_sequences(spark, folder).collect()
    ids = {i: [*token_ids("word_bpe_49k.json", text), 1] for i, text, _ in texts}
    held, sequences = defaultdict(Counter), defaultdict(list)
    for p in pieces:
        own = ids[p.doc_id]
        assert (p.doc_tokens, p.ids_crc32) == (len(own), checksum(own[p.start : p.start + p.length])) and p.length > 0
        held[p.doc_id].update(range(p.start, p.start + p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    copies = Counter(i for i, _, _ in texts)
    assert all(held[i] == Counter(dict.fromkeys(range(len(own)), copies[i])) for i, own in ids.items())
    for own in map(sorted, sequences.values()):
        ends = [0, *(offset + length for offset, length in own)]
        assert [offset for offset, _ in own] == ends[:-1] and ends[-1] <= 2048


def test_source_mix(spark, folder, texts):
    sizes, by_source = [(i, len(WORD.findall(text)), source) for i, text, source in texts], Counter()
    for _, size, source in sizes:
        by_source[source] += size
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, target, total = set(order), {}, 1.5 * sum(by_source.values())
    while left:
        share = {s: (total - sum(target.values())) * weights[s] / sum(weights[o] for o in left) for s in left}
        above = {s for s in left if share[s] > 2 * by_source[s]}
        target |= {s: 2 * by_source[s] for s in above} if above else share
        left = left - above if above else set()
    found = queries.source_mix(spark, folder).collect()
    expected = Counter((i, size, by_source[s], round(target[s], 3)) for i, size, s in sizes)
    assert Counter((r.doc_id, r["size"], r.source_size, round(r.target, 3)) for r in found) == expected
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)


def test_document_quality(spark, folder, texts):
    expected = Counter()
    for i, text, _ in texts:
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, three in enumerate(zip(words, words[1:], words[2:])) if threes[three] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    found = queries.document_quality(spark, folder)
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows(found.select(*names)) == expected
    assert found.where("base_failed and kept").isEmpty() and not found.where("kept").isEmpty()


def test_stored_token_ids(spark, folder, texts):
    found = sorted(queries.stored_token_ids(spark, folder).collect(), key=lambda r: r.start)
    ids = [(i, [*token_ids("byte_bpe_50k.json", text), 2]) for i, text, _ in texts]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((i, len(own), checksum(own)) for i, own in ids)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    numbered = [r.doc_id for r in found if r.doc_id is not None]
    assert numbered == sorted(numbered)


def test_url_verdicts(spark, folder):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    found = {r.page_id: r for r in queries.url_verdicts(spark, folder).collect()}
    assert len(found) == len(URLS) + 1
    for page, url in [*enumerate(URLS), (99, URLS[0])]:
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host) :])[0], host.translate(UPPER)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, found[page].verdict))
        assert tuple(found[page]) == (page, host, path, rule, verdict) and verdict in ("allow", "block")


def test_personal_data_spans(spark, folder, texts):
    digits = lambda found: re.sub("[^0-9]", "", found)
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 14 <= len(digits(found)) <= 19 and luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 10 <= len(digits(found)) <= 15),
    }
    expected = Counter()
    for i, text, _ in texts:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (form, holds)) in enumerate(kinds.items()) for m in re.finditer(form, text) if holds(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = Counter(kind for *_, kind in spans)
        expected[i, *(counts[kind] for kind in kinds), hashlib.sha256(listed.encode()).hexdigest()] += 1
    assert rows(queries.personal_data_spans(spark, folder).drop("spans")) == expected


def test_quick_test_never_misses_a_word(texts):
    for _, text, _ in texts:
        for word in {m[0].lower() for m, _ in zip(personal_data._WORD.finditer(text), range(500))}:
            assert personal_data.quick_test(frozenset([word, "zzzz"]))(text)
    assert not personal_data.quick_test(frozenset(["kim", "48"]))("Kimono 148 akim 480")
    assert personal_data.quick_test(frozenset(["kim", "48"]))("KIM2")


def test_document_token_counts(spark, folder, texts):
    expected = Counter()
    for i, text, _ in texts:
        n = len(token_ids("byte_bpe_50k.json", text))
        expected[i, len(text.encode()), n, n > 512] += 1
    assert rows(queries.document_token_counts(spark, folder)) == expected


def test_empty_tables_give_no_rows(spark, folder, tmp_path):
    for name in ("documents", "pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = (queries.near_duplicate_groups, queries.packed_sequences, queries.source_mix, queries.document_quality, queries.stored_token_ids)
    for job in (*jobs, queries.url_verdicts, queries.personal_data_spans, queries.document_token_counts):
        assert job(spark, str(tmp_path)).isEmpty(), job.__name__
