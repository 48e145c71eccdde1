"""Periodic runs, spelling variants and groups of near-duplicate vectors, against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from rows import SCHEMA, documents

from clickmart.llm import periodic_runs as repeats
from clickmart.llm.spelling import Acceptor, near_words, spelling_variants
from clickmart.llm.vector_groups import near_duplicate_vectors


def all_runs(words):
    """Every run of a text, by trying all periods."""
    found, n = set(), len(words)
    for period in range(1, n // 4 + 1):
        same = [False, *(words[i] == words[i + period] for i in range(n - period)), False]
        edges = [i for i in range(len(same) - 1) if same[i] != same[i + 1]]
        for start, end in zip(edges[::2], edges[1::2]):
            length = end - start + period
            inside = any(s <= start and start + length <= s + n for s, n, _ in found)
            if length >= max(6, 4 * period) and not inside:
                found.add((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def loops(seed):
    """Words of a small vocabulary, some of them repeated with a period."""
    pick = random.Random(seed)
    words = [pick.randrange(pick.choice([1, 2, 4, 40])) for _ in range(pick.randint(0, 150))]
    for _ in range(3 if len(words) > 8 else 0):
        start, period = pick.randrange(len(words)), pick.randint(1, len(words) // 4)
        for i in range(start + period, min(len(words), start + period * pick.randint(3, 7))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("largest_block", [2**19, 4])
def test_runs_match_brute_force(monkeypatch, largest_block):
    monkeypatch.setattr(repeats, "LARGEST_BLOCK", largest_block)
    texts = [loops(seed) for seed in range(400)]
    found = repeats.periodic_runs([np.array(t, np.int64) for t in texts])
    assert found == [all_runs(t) for t in texts]
    assert sum(map(len, found)) > 300


def test_transform_is_exact():
    x = np.random.default_rng(0).integers(0, repeats.PRIME, (3, 1024)).astype(float)
    back = repeats.transform(repeats.transform(x), inverse=True) % repeats.PRIME
    assert (back == x * 1024 % repeats.PRIME).all()


def test_repeats_of_documents(spark):
    looped = "Start here: " + "one two three " * 5 + "one end end end end end end end."
    docs = documents(spark).union(spark.createDataFrame([(20, looped, "web", "x"), (21, "a " * 100_000, "web", "x")], SCHEMA))
    found = repeats.find_repeats(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[20].runs == [(2, 16, 3), (18, 6, 1)] and by_id[20].strongest == (18, 6, 1)
    assert by_id[20].collapsed == "Start here: one two three end end."
    assert by_id[21].runs == [(0, 100_000, 1)] and by_id[21].collapsed == "a"
    assert all((by_id[i].n_words, by_id[i].runs, by_id[i].strongest, by_id[i].collapsed) == (0, [], None, "") for i in (5, 6, 7))
    assert by_id[8].collapsed == "Two words" and by_id[10].n_words == 20_000
    assert repeats.find_repeats(docs.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words(n, seed=1):
    pick = random.Random(seed)
    return sorted({"".join(pick.choice("abé") for _ in range(pick.randint(1, 8))) for _ in range(n)})


def test_composed_automata_accept_near_words():
    words = made_up_words(300)
    expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words[:i]) if one_edit(a, b)}
    assert {(max(p), min(p)) for p in Acceptor(words).one_edit_apart()} == expected


def test_split_parts_lose_no_pair(spark):
    words = ["z" * 3000, "z" * 2999 + "y", *made_up_words(400)]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = Counter((r.word, r.near, r.near_n) for r in near_words(rows, largest_part=20).collect())
    assert found == Counter((a, b, j) for a in words for j, b in enumerate(words) if a != b and one_edit(a, b))


def test_spelling_variants(spark):
    text = "Colour colour COLOUR colour colour colour; color color colors colors colors été! Étage étage étage étages lonely lonely lonely rare12rare"
    found = spelling_variants(spark.createDataFrame([(text,), (None,), ("",), ("colou colou colou",)], "text string")).collect()
    assert {tuple(r) for r in found} == {
        ("colour", 6, 1, None, None, "colour"),
        ("colou", 3, 1, "colour", 6, "colour"),
        ("colors", 3, 0, None, None, "colors"),
        ("lonely", 3, 0, None, None, "lonely"),
    }
    chain = " ".join(["abcde"] * 3 + ["abcdx"] * 6 + ["abcyx"] * 12 + ["abzyx"] * 24)
    roots = {r.word: r.root for r in spelling_variants(spark.createDataFrame([(chain,)], "text string")).collect()}
    assert roots == dict.fromkeys(("abcde", "abcdx", "abcyx", "abzyx"), "abzyx")
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_vector_groups_match_all_pairs(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 24))
    own = np.concatenate([centre + random.normal(size=(n, 24)) * 0.1 for centre, n in zip(centres, [300, *range(1, 40)])])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(own)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [], [1.0], rows[0][1][:3]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, [2 * x for x in rows[0][1]], 0), rows[0]]
    links, group = Counter(), [*range(len(rows))]
    usable = [v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v) and label is not None for _, v, label in rows]
    unit = [np.array(v) / np.linalg.norm(v) if ok else None for ok, (_, v, _) in zip(usable, rows)]
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98:
                links.update((i, j))
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    expected = Counter((rows[i][0], links[i], first[group[i]], rows[i][0] == first[group[i]]) for i in range(len(rows)))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block in (50, 2000):
        assert Counter(map(tuple, near_duplicate_vectors(vectors, block).collect())) == expected
    assert sum(links.values()) > 10_000
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
