"""The jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import align, bpe, licenses, mixing, overlap, quality, repeats, sharding, simhash, topk, toxicity

SHARDS = 16
RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def ranks_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and detected licences of every document."""
    return licenses.scan_licences(_table(spark, sf_dir, "documents")).drop("detections")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _table(spark, sf_dir, "embeddings")
    return topk.top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mix = mixing.mix_sources(_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document among 16, and among 17."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(_table(spark, sf_dir, "documents"), tree, sharding.with_own_region(tree, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the bytes they decode to."""
    ranks = bpe.load_ranks(spark, ranks_path())
    return docs.select("doc_id", bpe.digests(F.col("text"), ranks).alias("tokens")).select("doc_id", "tokens.*")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(spark, _table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.score_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(f"measures.{c}" for c in counts), "base_failed", "kept", "anomaly")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of long passages that an earlier document has too."""
    return repeats.repeated_passages(_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels").filter(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "gain")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align.align_tokenizers(_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                   os.path.join(folder, "piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark."""
    found = overlap.benchmark_overlap(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_remove("items", ""), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
