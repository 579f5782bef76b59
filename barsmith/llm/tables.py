"""Helpers for intermediate tables, hot join keys and row filters of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import work_dir

# A filter holds 2**FILTER_BITS bits (1 MB), however many keys it is built from.
FILTER_BITS = 23
_PART_BITS = 15


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Cuts the lineage on storage that survives lost executors.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator that passes on its rows' other columns take any names for them.

    Operators name their own columns with a leading underscore.  Such columns
    of the caller pass under longer names than any other column has.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        longer = "x" * max(map(len, docs.columns))
        aside = {c: longer + c for c in docs.columns if c.startswith("_")}
        done = operator(docs.withColumnsRenamed(aside), *args, **kwargs)
        return done.withColumnsRenamed({new: old for old, new in aside.items()})

    return run


def join_hot(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", condition=None) -> DataFrame:
    """Equi-join whose hot keys adaptive execution can split.

    An aggregate that is already partitioned by the key would be joined in
    place, and Spark only splits partitions of a join's own shuffles.  A
    second key, derived from the first, makes both sides shuffle for the join.
    """
    l, r = (df.withColumn("_hot", F.xxhash64(*on)) for df in (left, right))
    return l.join(r, [*on, "_hot"], how).drop("_hot")


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS))


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """Bitmap of hashed keys: at most 256 rows of 4 KB, safe to broadcast for any input."""
    slot = _slot(F.col(key))
    return keys.groupBy(F.shiftright(slot, _PART_BITS).alias("_part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << _PART_BITS) - 1))).alias("_bits")
    )


def with_maybe(df: DataFrame, bitmap: DataFrame, key: Column, name: str) -> DataFrame:
    """Add boolean ``name``: false only where ``key`` is surely none of the bitmap's keys."""
    slot = _slot(key)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(slot.bitwiseAND(F.lit((1 << _PART_BITS) - 1)), 3).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.expr("shiftright(cast(_byte as int), cast(_slot & 7 as int)) & 1")
    joined = df.withColumn("_slot", slot).join(F.broadcast(bitmap), F.shiftright("_slot", _PART_BITS) == F.col("_part"), "left")
    return joined.withColumn("_byte", byte).withColumn(name, F.coalesce(bit == 1, F.lit(False))).drop("_slot", "_part", "_bits", "_byte")


def only_ids(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is in ``ids``; only rows that pass the bitmap are shuffled."""
    maybe = with_maybe(docs, key_filter(ids, key), F.col(key), "_maybe")
    return maybe.filter("_maybe").drop("_maybe").join(ids.select(key), key, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is not in ``ids``; null keys stay.

    Most rows are passed on where they are read; only rows that hit the
    bitmap are shuffled to settle them exactly.
    """
    maybe = with_maybe(docs, key_filter(ids, key), F.col(key), "_maybe")
    suspects = maybe.filter("_maybe").drop("_maybe").join(ids.select(key), key, "left_anti")
    return maybe.filter("NOT _maybe").drop("_maybe").unionByName(suspects.select(*docs.columns))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Bitmap of the keys that occur in more than one row."""
    return written(key_filter(df.groupBy(key).count().filter("count > 1"), key), "repeated_keys")


def one_row_per_key(df: DataFrame, key: str, value: str, repeated: DataFrame) -> DataFrame:
    """``key`` and ``value`` once per key; equal keys must have equal values.

    Keys outside the bitmap ``repeated`` pass where they are read; the others
    are merged before and after one shuffle.
    """
    rows = with_maybe(df, repeated, F.col(key), "_again")
    merged = rows.filter("_again").groupBy(key).agg(F.first(value).alias(value))
    return rows.filter("NOT _again").select(key, value).unionByName(merged)


def ranked(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the group's ``size``.

    Rows are sorted by range over all partitions, so a large group is spread
    over many; a position is the row's place in its partition plus the group's
    rows in earlier ones.
    """
    keys = [*groups, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed = written(placed.withColumn("_range", F.shiftright("_place", 33)), "ranked")
    parts = placed.groupBy(*groups, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*groups)
    before = F.sum("_rows").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*groups, "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("size"))
    return placed.join(parts, [*groups, "_range"]).withColumn("position", F.col("_place") + F.col("_shift")).drop("_place", "_range", "_shift")
