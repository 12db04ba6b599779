"""One function of (session, folder of tables) for each of the text operations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    language_model, license_scan, secret_scan, sentencepiece_bpe, shingle_join, source_mix, substring_dedup,
    token_alignment, toxicity, vector_neighbours,
)

BPE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_model() -> str:
    """The model file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BPE_MODEL)


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and spans."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return sentencepiece_bpe.token_report(table(spark, data_dir, "documents"), bpe_model())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored for toxicity; one fold of labels stays unseen for measuring."""
    return toxicity.toxicity_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links and components."""
    return vector_neighbours.near_duplicates(table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return source_mix.mix_sources(table(spark, data_dir, "documents")).drop("source")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with much the same word shingles."""
    return shingle_join.similar_documents(table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of most of them."""
    return language_model.language_report(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_report(table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and a SentencePiece model line up in every document."""
    byte_file = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL)
    return token_alignment.alignment_report(table(spark, data_dir, "documents"), byte_file, bpe_model())
