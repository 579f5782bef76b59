"""Corpus pipeline: from raw documents to packed token sequences.

Every stage takes (spark, docs, data_dir) and returns what it keeps; ``run``
writes each result as Parquet and hands it to the next stage.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.llm import exact_duplicates, language_id, near_duplicates, packing, secrets
from barsmith.llm.jobs import documents, tokenizer_file
from barsmith.llm.tables import any_columns, without_ids, written
from barsmith.session import work_dir

# With a lower mean probability a document counts as being in no known language.
LEAST_LANGUAGE_SCORE = 0.3
# Documents with this share of their shingles in common are near copies.
NEAR_COPY_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in no language that the labelled ones show."""
    model = language_id.train(docs.select("text", "lang"))
    found = language_id.identify(docs, model)
    unknown = found.filter((found.lang_pred == language_id.UNDETERMINED) | (found.score < LEAST_LANGUAGE_SCORE))
    return any_columns(without_ids)(docs, written(unknown.filter("doc_id IS NOT NULL").select("doc_id"), "unknown_language"), "doc_id")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_duplicates.drop_near_duplicates(docs, NEAR_COPY_PERCENT)


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mask; every document stays."""
    return secrets.mask_secrets(docs, work_dir(spark, "blob_ledger"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents into training sequences, one row per piece."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
