"""The operators applied to the whole tables of a folder.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet``.  Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import scratch_path
from clickmart.llm import main_text as pages_text
from clickmart.llm import mixing, near_dedup, packing, personal_data, quality, token_counts, token_store, url_filter, vector_groups, vector_search

#: Sources take these weights in turn and share this part of all words.
MIX_WEIGHTS, MIX_PERCENT = (3, 1, 2), 150
SEQUENCE_TOKENS, SEQUENCE_END = 2048, 1
STORE_END = 2
TOKEN_LIMIT = 512

URL_RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules (host, path, verdict)
"""


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    found = near_dedup.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed sequences."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_END, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(mixing.mix_sources(_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_PERCENT))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and the verdict of the rule cascade."""
    docs = _table(spark, folder, "documents")
    rules = quality.order_rules(docs, "text", quality.CONTENT_RULES)
    return docs.select("doc_id", quality.quality_measures(F.col("text"), rules).alias("measures")).select("doc_id", "measures.*")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in a token store of the whole corpus, as read back from its files."""
    path = scratch_path(spark, "token-store")
    token_store.write_token_store(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), STORE_END)
    return token_store.read_token_store(spark, path)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts by kind, and all spans as text."""
    found = personal_data.personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    listed = lambda own: F.array_join(F.transform(own, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s.kind.isin(*personal_data.IDENTIFIERS))
    return found.select("doc_id", *map(count, personal_data.IDENTIFIERS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    text = pages_text.main_text_of(F.col("html")).alias("text")
    return _table(spark, folder, "pages").select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes and tokens of each document, and whether it exceeds the limit."""
    docs = _table(spark, folder, "documents")
    counts = token_counts.token_counts(docs, "text", tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*", (F.col("counts.n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near duplicates of the same label: how many there are, and their group."""
    return vector_groups.near_duplicate_vectors(_table(spark, folder, "embeddings"))
