"""From raw documents to packed training sequences, in five stages.

1. Quality rules drop junk.
2. Of each group of near duplicates, one document stays.
3. Personal data is replaced by its kind in square brackets.
4. Sources are mixed to their weights: documents of small, heavy sources are
   repeated, and some of large, light ones left out.  They are stored in the
   order of the mix, so that each sequence gets its share of the sources.
5. The texts are tokenized and packed into sequences.

Every stage but the last returns the columns that it was given.  Each result is
written as Parquet and read again, so a stage that fails can be run again
without those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import mixing, near_dedup, packing, personal_data, quality
from clickmart.llm.queries import MIX_PERCENT, MIX_WEIGHTS, SEQUENCE_END, SEQUENCE_TOKENS, tokenizer_file
from clickmart.llm.storage import row_key, stored


#: Documents that a Python worker gets at once; some are very long.
BATCH_DOCUMENTS = 1_000


def _in_small_batches(spark: SparkSession) -> None:
    """Bound the memory that texts take on their way to Python workers and back."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_DOCUMENTS))


def _with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Each document as one struct, apart from its key, whatever its columns are called."""
    return docs.select(F.struct("*").alias("doc"), key.alias("key"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    _in_small_batches(spark)
    rules = quality.order_rules(docs, "text", [*quality.BASE_RULES, *quality.CONTENT_RULES])
    return docs.where(quality.keeps(F.col("text"), rules))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of repeated rows, one."""
    _in_small_batches(spark)
    stays = near_dedup.near_duplicates(docs).where("kept").select(F.col("row").alias("key")).distinct()
    keyed = _with_key(docs, row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(stays, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced and n_chars brought up to date."""
    _in_small_batches(spark)
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]  # the text isn't carried twice
    found = personal_data.personal_data(docs.select("doc_id", "text", F.struct(*others).alias("doc")))
    clean = found.withColumn("text", personal_data.without(F.col("text"), F.col("personal_data")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*((new[name] if name in new else F.col("doc").getField(name)).alias(name) for name in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number, in the order of the mix."""
    key = F.xxhash64("doc_id", "text")
    mix = mixing.mix_sources(docs.select(key.alias("doc_id"), "text", "source"), MIX_WEIGHTS, MIX_PERCENT)
    begins = F.when((F.col("first") == 0) & (F.col("words") > 0), F.col("slot"))
    rows = mix.where("size > 0").groupBy("source", "part", "row", "doc_id", "size").agg(F.sum("words").alias("taken"), F.collect_list(begins).alias("slots"))
    times = F.round(F.sum("taken") / F.sum("size")).cast("int")
    copies = rows.groupBy(F.col("doc_id").alias("key")).agg(times.alias("times"), F.array_sort(F.flatten(F.collect_list("slots"))).alias("slots"))
    slot = F.coalesce(F.get("slots", F.col("copy")), F.array_max("slots"))
    copies = copies.where("times > 0").select("key", "slots", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy"))
    repeated = _with_key(docs, key).join(copies.select("key", slot.alias("slot")), "key")
    return repeated.repartitionByRange("slot").sortWithinPartitions("slot", "key").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of one length."""
    _in_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_END, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents.parquet`` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
