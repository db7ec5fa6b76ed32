"""From raw documents to training sequences.

Each stage reads what the one before it kept and writes its own result as Parquet:
quality rules, a perplexity classifier, one document of each group of near copies, and
packing into sequences.

Every stage but the last returns the columns of its documents unchanged, whatever their names. A null
text counts as an empty one, which the first stage rejects. Rows that share an id, or have none, are
kept together if one of them is kept; near_duplicates then leaves one of equal rows. An empty
table passes every stage as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language_model, packing, quality_rules, simhash
from quarry.llm.queries import vocabulary_file
from quarry.llm.staging import staged
from quarry.sources.tables import read_table


def _rows_of(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept_ids`` (column ``id``), columns unchanged."""
    wanted = kept_ids.select(F.col("id").alias("_kept_id"))
    return docs.join(wanted, F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id")), "left_semi")


def keep_good_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the text rules and consist mostly of content lines."""
    field = quality_rules.train_line_field(docs, read_table(spark, data_dir, "labels"), "doc_id", "text", "quality")
    return _rows_of(docs, quality_rules.assess(docs, field).where("kept"))


def keep_fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a language model of trusted text finds no more surprising than their language allows."""
    return _rows_of(docs, language_model.classify(docs, read_table(spark, data_dir, "labels")).where("kept"))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; a repeated row stays once."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return _rows_of(docs, found.where("id <=> component")).dropDuplicates(["doc_id", "text"])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of related documents, one row per piece of a document."""
    pieces = packing.pack_sequences(docs, vocabulary_file("word_bpe_49k.json"), end_id=1)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_lines),
    ("quality_classifier", keep_fluent),
    ("near_duplicates", keep_one_of_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
