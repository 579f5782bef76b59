"""Corpus jobs: each reads the landed text tables of a folder and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import exact_duplicates as exact
from barsmith.llm import near_duplicates as near
from barsmith.llm import fuzzy_lines, katz, language_id, main_text, packing, quality, secrets, sentence_pieces
from barsmith.llm.tables import written
from barsmith.session import work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for every exact text, with the text's SHA-256."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return exact.exact_duplicates(docs.withColumn("text_sha256", F.sha2(exact.normalised(), 256)), ("text_sha256",)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near.near_duplicates(documents(spark, data_dir))


def _of_kind(kind: str):
    return lambda finding: finding["kind"] == kind


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document, with the positions of all and a digest of the three base kinds."""
    found = secrets.find_secrets(documents(spark, data_dir), work_dir(spark, "blob_ledger"))
    base = ("assign", "access", "hex")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(F.filter("findings", _of_kind(k))).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(joined(F.filter("findings", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _fold(parts: int) -> Column:
    """Stable fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = documents(spark, data_dir)
    held_out = _fold(4) == 2
    model = language_id.train(docs.filter(~held_out).select("text", "lang"))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from training."""
    docs = documents(spark, data_dir)
    held_out = _fold(5) == 0
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(spark.read.parquet(f"{data_dir}/pages.parquet"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    vocabulary = sentence_pieces.load(tokenizer_file("piece_bpe_32k.model"))
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    # Written in between, so that a task runs one Python worker at a time and not two.
    encoded = written(sentence_pieces.encode(docs, vocabulary), "piece_ids")
    decoded = sentence_pieces.decode(encoded, vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", (F.xxhash64("text") == F.col("text_hash")).alias("same_text"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after dropping lines that occur, alike or nearly so, elsewhere."""
    return fuzzy_lines.drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a language model trained on six sevenths of them."""
    held_out = _fold(7) == 2
    scored = katz.score(documents(spark, data_dir).withColumn("learn", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
