"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


_LOCAL_WORK: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored results.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it. Only a local
    session without that setting gets a fresh folder of its own under the
    system temp folder (one per Spark context); a cluster session without it
    is refused, since a machine-local folder would be lost with its executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        conf_dir = _LOCAL_WORK.setdefault(id(sc), tempfile.mkdtemp(prefix="semtab-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(conf_dir)
    return conf_dir


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work folder for one run's outputs."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def state_dir(spark: SparkSession, label: str) -> str:
    """A stable folder below the work folder, reused across runs of one job."""
    return os.path.join(work_dir(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a stage feeds several later steps: they read the stored rows
    instead of recomputing the stage, plans stay small, and a lost executor
    costs a re-read rather than a recomputation from the source.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
