"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a single-machine session gets a temporary folder. A cluster does not,
    because its executors could not see it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="txnrisk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return files.join(
        get_shared_folder(spark), "txnrisk", f"{prefix}-{uuid.uuid4().hex[:16]}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a summary DataFrame so that it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet files that are kept until the application exits."""
    spark = df.sparkSession
    folder = new_temp_path(spark, "scratch")
    df.write.parquet(folder)
    files.discard_on_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its estimated size is within the limit.

    Larger tables use a sort-merge join, where adaptive query execution (AQE) handles skewed keys.
    The size is estimated up front because AQE only learns it after shuffling both sides.
    """
    df = checkpoint(df)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= limit_bytes else df.hint("merge")
