"""Jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import path_join
from . import exact_dedup, negatives, ngrams, packing, pieces, quality, secrets, sharding, simhash, spelling, substrings, warc, winnowing


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(folder, f"{name}.parquet"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    return secrets.document_secrets(read_table(spark, folder, "documents"))


def stable_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of every document, with its shard after one more is appended."""
    return sharding.document_shards(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.document_components(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts and verdict of every document, by a line labelling learned from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = quality.learn_lines(documents, read_table(spark, folder, "labels"))
    return quality.quality_report(documents, model)


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names in every Python process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_vocabulary() -> str:
    """Vocabulary file for packing."""
    return vocabulary("word_bpe_49k.json")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and whether they decode to its text."""
    return pieces.document_pieces(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), word_vocabulary())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document before and after passages of earlier documents are removed."""
    return substrings.document_repeats(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of sequences of up to three words."""
    return ngrams.document_scores(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's archive record, read back after writing and normalising the archives."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, before and after the next document's start replaces its second half."""
    return winnowing.compare_neighbours(read_table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Usual spelling of every word that all documents together use at least three times."""
    return spelling.document_variants(read_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for the five best positives of every hundredth embedding."""
    return negatives.embedding_negatives(read_table(spark, folder, "embeddings"))
