"""Turn raw documents into tokens: drop bad documents, near copies and repeated passages, mix the sources, encode.

Run it with `run(spark, folder)`, where the folder holds `documents.parquet` and `labels.parquet`.
Every stage works on all that the one before it kept, and what it returns is written to the shared
folder, so a stage that fails can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import bpe, mixing, quality, repeats, simhash
from cairn.llm.queries import ranks_path
from cairn.llm.staging import stage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the isolation forest reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return repeats.cut_repeats(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from the sources by weight; a document comes twice if its source has to."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: `doc_id, source, n_tokens, ids`."""
    ranks = bpe.load_ranks(spark, ranks_path())
    return (docs.select("doc_id", "source", bpe.encode(F.col("text"), ranks).alias("ids"))
            .select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", without_near_copies),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
