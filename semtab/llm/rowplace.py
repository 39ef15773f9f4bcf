"""Where a row is stored: a key that two scans of the same files agree on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_key() -> Column:
    """64-bit hash of the path of the row's Parquet file."""
    return F.xxhash64(F.col("_metadata.file_path"))


def row_in_file() -> Column:
    """Number of the row in its Parquet file."""
    return F.col("_metadata.row_index")
