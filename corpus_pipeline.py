"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage reads what the one before it wrote. All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bpe, mixing, near_duplicates, quality, recipes
from reviewlens.llm.tables import keep_listed, saved


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's ``labels``, does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    machine = quality.fit_quality(docs, labels)
    return docs.where(quality.quality_score(machine) >= 0.3)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return keep_listed(docs, recipes.exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_listed(docs, near_duplicates.near_duplicates(docs).where("kept"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the amounts in which their sources' targets take them."""
    return mixing.mixed_texts(docs, mixing.mix_sources(docs))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to.

    The rank file is read from the folder in the environment's ``TOKENIZER_DIR``.
    """
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = bpe.encode(docs, vocabulary, decoded=True)
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality classifier", good_quality),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("token encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, each written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
