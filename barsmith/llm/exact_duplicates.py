"""Exact duplicates by progressive refinement: length, prefix, then whole text.

Each level looks closer at the rows that the one before left in question.
What a level found is passed on as a bitmap of fixed size, so texts are tested
where they are read and never shuffled for the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import any_columns, join_hot, key_filter, with_maybe, written

PREFIX_CHARS = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str = "text") -> Column:
    """The text as compared: null is empty, A-Z are lower-cased, nothing else changes."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def _repeated(keys: DataFrame, key: Column) -> DataFrame:
    return key_filter(keys.groupBy(key.alias("key")).count().filter("count > 1"), "key")


def _suspects(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_suspect``: false where no other row has this length and prefix."""
    length = F.octet_length(F.coalesce("text", F.lit("")))
    sized = docs.withColumn("_length", length)
    sized = with_maybe(sized, _repeated(docs, length), F.col("_length"), "_same_length")
    prefix = F.when(F.col("_same_length"), F.xxhash64("_length", F.translate(F.substring(F.coalesce("text", F.lit("")), 1, PREFIX_CHARS), UPPER, LOWER)))
    keyed = sized.withColumn("_prefix", prefix)
    bitmap = written(_repeated(keyed.filter("_same_length"), F.col("_prefix")), "prefix_filter")
    return with_maybe(keyed, bitmap, F.col("_prefix"), "_suspect").drop("_length", "_same_length", "_prefix")


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns ``carry``, keep_id, group_size and kept of every row.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the largest doc_id stays.  Rows that repeat a
    doc_id and text are one document in several rows: all are counted and
    marked alike.  A group whose doc_ids are all null keeps null.
    """
    rows = _suspects(docs.select("doc_id", "text", *carry)).withColumn("_hash", F.when(F.col("_suspect"), F.sha2(normalised(), 256)))
    rows = written(rows.drop("text", "_suspect"), "text_hashes")
    groups = rows.filter("_hash IS NOT NULL").groupBy("_hash").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    alone = rows.filter("_hash IS NULL").select("*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    marked = alone.unionByName(join_hot(rows.filter("_hash IS NOT NULL"), groups, ["_hash"])).drop("_hash")
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


@any_columns
def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One whole row of every group of equal texts, that with the largest doc_id.

    Rows without a suspected copy pass where they are read.  Of the others,
    copies are merged before and after one shuffle by hash.  Repeated rows are
    merged as well.
    """
    rows = _suspects(docs)
    merged = (
        rows.filter("_suspect").groupBy(F.sha2(normalised(), 256).alias("_hash"))
        .agg(F.max_by(F.struct(*docs.columns), F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("row")).select("row.*")
    )
    return rows.filter("NOT _suspect").select(*docs.columns).unionByName(merged)
