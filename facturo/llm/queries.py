"""The corpus operators applied to the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm import (decontamination, divergence, embedding_dedup, language, licenses,
                         line_dedup, ngram_join, packing, repeats, sentence_pieces,
                         spelling, token_counts, warc)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read them back."""
    return warc.archive_round_trip(spark, _table(spark, root, "pages"))


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stems from the benchmark."""
    return decontamination.contamination(_table(spark, root, "documents"),
                                         _table(spark, root, "benchmark"))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.token_counts(_table(spark, root, "documents"),
                                     tokenizer_file("byte_bpe_50k.json"))


def run_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.license_notices(_table(spark, root, "documents"))


def run_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return embedding_dedup.similar_vectors(_table(spark, root, "embeddings"))


def run_sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each document, and whether they spell its text again."""
    docs = _table(spark, root, "documents")
    path = tokenizer_file("piece_bpe_32k.model")
    return (sentence_pieces.decode(sentence_pieces.encode(docs, path), path)
            .select("doc_id", "ids", F.size("ids").alias("n_pieces"),
                    F.octet_length("text").alias("decoded_bytes")))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents with passages of earlier ones, and what is left of them."""
    return repeats.without_repeated_passages(_table(spark, root, "documents"))


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    return language.identify(_table(spark, root, "documents"))


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return ngram_join.similar_documents(_table(spark, root, "documents"), 3, 90)


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that repeats an earlier one, and where that is."""
    return line_dedup.repeated_lines(_table(spark, root, "documents"))


def run_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), with_ids=False)
    return packing.pack(pieces).drop("number")


def run_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The frequent words of the documents and the more usual word that each is a variant of."""
    return spelling.spelling_variants(
        spelling.word_counts(_table(spark, root, "documents"), drop_one_in=199))


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.source_divergence(_table(spark, root, "documents"))
