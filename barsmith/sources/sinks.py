"""Writers for produced tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                skip_empty: bool = False) -> bool:
    """Overwrite ``path`` with ``df`` as zstd Parquet.

    With ``skip_empty`` an empty result leaves the previous table in place
    (a failed or empty refresh must not wipe good data).  The frame is
    persisted for the emptiness probe so it is computed once.
    Returns whether a write happened.
    """
    if skip_empty:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if df.isEmpty():
                return False
            _write(df, path, partition_by)
        finally:
            df.unpersist()
        return True
    _write(df, path, partition_by)
    return True


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
