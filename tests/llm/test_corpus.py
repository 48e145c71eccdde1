"""Near duplicates, source mix, URL rules, vector search and the whole pipeline."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import SCHEMA, documents, prose

import corpus_pipeline
from clickmart.llm.mixing import mix_sources, words_taken
from clickmart.llm.near_dedup import near_duplicates
from clickmart.llm.url_filter import judge_urls
from clickmart.llm.vector_search import nearest


def test_near_duplicates(spark):
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(documents(spark)).collect())
    alone = {(i, i, True): 1 for i in (5, 6, 7, 10, 11)}
    assert found == Counter(alone | {(1, 1, True): 1, (2, 1, False): 1, (3, 1, False): 1, (4, 4, True): 2, (8, 8, True): 1, (9, 8, False): 1, (None, None, True): 1})
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chains_of_near_duplicates_match_all_pairs(spark):
    words = prose(5, 400).split()
    texts = [" ".join(words[i : i + 200]) for i in range(0, 120, 8)] + [" ".join(words[i : i + 200]) for i in (150, 190)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    group = [*range(len(texts))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(group))


def test_source_mix(spark):
    many = [(100 + i, prose(i, 60 + i), "web", "x") for i in range(60)]
    docs = documents(spark).union(spark.createDataFrame(many, SCHEMA))
    taken = words_taken(mix_sources(docs, (3, 1, 2), 150, block=64)).collect()
    assert Counter((r.doc_id, r["size"]) for r in taken) == Counter((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect())
    assert all(0 <= r.taken <= 2 * r["size"] for r in taken)
    by_source, targets = Counter(), {r.source: r.target for r in taken}
    for r in taken:
        by_source[r.source] += r.taken
    assert all(abs(by_source[s] - target) <= 1 for s, target in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in taken))
    assert Counter(map(tuple, taken)) == Counter(map(tuple, words_taken(mix_sources(docs, (3, 1, 2), 150, block=64)).collect()))
    assert words_taken(mix_sources(spark.createDataFrame([], SCHEMA), (1,), 150)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow")], "host string, path string, verdict string")
    expected = {
        "http://WWW.Example.org/es/1?q": ("example.org/es/", "block"),
        "http://example.org/es/okay": ("example.org/es/ok", "allow"),
        "http://badexample.org/es/1": ("org/", "allow"),
        "http://example.org": (None, "none"),
        "example.org/es/": (None, "none"),
        "": (None, "none"),
        None: (None, "none"),
    }
    pages = spark.createDataFrame([(i, url, 0) for i, url in enumerate([*expected, None])], "page_id long, url string, bits int")
    found = judge_urls(pages, rules, otherwise="none").collect()
    assert len(found) == len(expected) + 1
    assert {r.url: (r.rule, r.verdict) for r in found} == expected
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(found)


def test_nearest_vectors_are_found(spark):
    own = np.random.default_rng(1).normal(size=(1500, 32)).astype("float32")
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(own)]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (2004, rows[0][1])]
    found = nearest(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    used = np.array([v for _, v in [*rows, odd[-1]]])
    ids = [*range(1500), 2004]
    unit = used / np.linalg.norm(used, axis=1, keepdims=True)
    best = {q: {ids[i] for i in np.argsort(-(unit @ unit[q]))[:6] if ids[i] != q} for q in range(0, 1500, 50)}
    assert {r.query_id for r in found} == {*best}
    assert sum(r.vec_id in best[r.query_id] for r in found) >= 0.9 * len(found)
    assert [(r.vec_id, round(r.score, 6)) for r in found if r.query_id == 0 and r.rank == 1] == [(2004, 1.0)]
    assert nearest(spark.createDataFrame(odd[:2], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_mixed_sources_are_spread_evenly(spark, scratch_dir):
    rows = [(i, prose(i, 100), "abc"[i // 200], "x") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = [r.source for r in corpus_pipeline.mix_to_weights(spark, docs, scratch_dir).collect()]
    whole, quarter = Counter(mixed), Counter(mixed[: len(mixed) // 4])
    assert set(whole) == {*"abc"} and sum(whole.values()) == pytest.approx(900, abs=3)
    assert all(quarter[s] == pytest.approx(whole[s] / 4, abs=25) for s in whole)
    assert sum(a != b for a, b in zip(mixed, mixed[1:])) < 100  # a slot has about ten documents of one source


def test_pipeline_stages(spark, scratch_dir):
    docs = documents(spark).withColumn("lang", F.lit("en")).withColumn("n_chars", F.length("text").cast("long"))
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, scratch_dir), "stage")
        seen.append(sorted((r.doc_id or 0) for r in docs.select("doc_id").distinct().collect()))
        assert name == "packing" or docs.dtypes == before.dtypes
    assert seen[0] == [0, 1, 2, 3, 4, 10]
    assert seen[1] == seen[2] == [0, 1, 4, 10]
    assert docs.where("length > 2048").count() == 0
