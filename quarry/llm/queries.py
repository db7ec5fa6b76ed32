"""The operators applied to whole tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    embeddings,
    fill_in_middle,
    language_model,
    packing,
    piece_encoding,
    quality_rules,
    repeated_text,
    simhash,
    token_blocks,
)
from quarry.llm import token_counts as transducers
from quarry.sources.tables import read_table
from quarry.workspace import fresh_folder


def vocabulary_file(name: str) -> str:
    """A file of the folder of tokenizer vocabularies that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint (hexadecimal) and the component of its near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its text statistics, and whether it holds enough content to keep."""
    docs = read_table(spark, data_dir, "documents")
    field = quality_rules.train_line_field(docs, read_table(spark, data_dir, "labels"), "doc_id", "text", "quality")
    return quality_rules.assess(docs, field).withColumnRenamed("id", "doc_id")


def token_file(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the corpus as a token table in id order; per document its place, length and checksum in it."""
    folder = fresh_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_blocks.write_tokens(docs, folder, vocabulary or vocabulary_file("byte_bpe_50k.json"), end_id=2)
    return token_blocks.read_tokens(spark, folder, with_ids=False).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The corpus packed into training sequences of up to 2048 ids, one row per piece of a document."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_sequences(docs, vocabulary or vocabulary_file("word_bpe_49k.json"), end_id=1)
    return pieces.withColumnRenamed("id", "doc_id")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its perplexity under a model of trusted text, and whether its language allows that much."""
    found = language_model.classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.withColumnRenamed("id", "doc_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector how many others of its label have a cosine of at least 0.93, and which of the linked ones to keep."""
    found = embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.93)
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document its size in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counted = transducers.count_tokens(docs, vocabulary or vocabulary_file("byte_bpe_50k.json"), limit=1024)
    return counted.withColumnRenamed("id", "doc_id")


def piece_encodings(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Per document the ids of the pieces of its best cut, their number and checksum, and whether decoding restores the text."""
    docs = read_table(spark, data_dir, "documents")
    found = piece_encoding.encode_pieces(docs, model or vocabulary_file("piece_bpe_32k.model"), ranked=True)
    return found.withColumnRenamed("id", "doc_id")


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how it was rearranged to train filling in the middle, with checksums of result and restored text."""
    made = fill_in_middle.rearrange(read_table(spark, data_dir, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(n) for c, n in ((F.col("output"), "output_sha256"), (text, "restored_sha256"))]
    return made.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", *digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much of it repeats 100 bytes or more of an earlier text, and a checksum of the rest."""
    cut = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
