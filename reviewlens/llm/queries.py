"""The operators applied to a folder of tables.

Every function takes a session and the folder that holds ``documents``,
``labels``, ``pages`` and ``benchmark`` as Parquet, and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    bpe,
    decontamination,
    language,
    language_model,
    mixing,
    near_duplicates,
    phrases,
    quality,
    recipes,
    repeats,
    rules,
    sharding,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether rules and isolation forest keep it."""
    judged = rules.quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", *rules.STATISTICS, "base_failed", "kept", "anomaly")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return recipes.exact_duplicates(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MB."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"))


def documents_in_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's target."""
    taken = mixing.words_taken(mixing.mix_sources(_table(spark, data_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = quality.fit_quality(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality.quality_score(machine).alias("score")
    ).withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, by a text model learned from all documents with a known language."""
    model = language.text_model(_table(spark, data_dir, "documents"))
    return language.identify(_table(spark, data_dir, "pages"), model)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.encode(_table(spark, data_dir, "documents"), vocabulary, decoded=True)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, by a model of six sevenths of them."""
    held_out = F.crc32(F.col("id").cast("string")) % 7 == 2
    return language_model.score_texts(_table(spark, data_dir, "documents"), held_out)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur twice are removed."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates and how many documents it is linked to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def documents_with_test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in the test set, and in which of its items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_leaks(docs, _table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "__leak.n_words",
        "__leak.n_hit",
        F.size("__leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("__leak.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("__leak.n_hit") > 0).alias("contaminated"),
    )
