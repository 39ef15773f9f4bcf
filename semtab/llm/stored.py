"""Intermediate results as Parquet in the shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from semtab.session import new_run_dir

#: Folders of the results stored in this run; no other folder is ever removed.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Cuts the lineage: what follows reads files that every executor sees, so a
    lost executor costs a re-read, and steps that read it twice see the same rows.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[back] = path
    return back


def discard(*frames: DataFrame) -> None:
    """Remove the files of results of ``stored`` that nothing will read any more."""
    for df in frames:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(df))
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
