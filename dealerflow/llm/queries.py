"""The operators applied to the tables of a folder, each over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.llm import (chat, clusters, language, mixing, near_duplicates, near_vectors, packing, pieces, private_data,
                            quality_classifier, quality_rules, toxicity)
from dealerflow.llm.tokens import tokenizer_file


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and keep-or-drop verdict of every document."""
    return quality_rules.quality_report(_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def text_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact or near copies of each other, and which one of each class stays."""
    return near_duplicates.text_classes(_table(spark, tables_dir, "documents"))


def vector_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings of one label are near-duplicates, and which one of each class stays."""
    return near_vectors.vector_classes(_table(spark, tables_dir, "embeddings"))


def rotated_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text from each participant's point of view."""
    return chat.rotated_dialogues(_table(spark, tables_dir, "conversations"))


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it."""
    return private_data.private_data_report(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    return quality_classifier.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding."""
    return clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))


def text_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's subword pieces, and the digest of the text they spell."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return pieces.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
