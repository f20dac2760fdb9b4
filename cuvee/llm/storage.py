"""Results that several steps of a job read, kept in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir; a local session without the setting gets one of its own."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="corpus-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def saved(df: DataFrame, label: str, **options: str | int) -> DataFrame:
    """Writes the rows once, as a table in the shared folder, and reads them from there.

    The table outlives a lost executor. It stays until the shared folder is cleaned, since the result is lazy. What was
    shuffled to make it is removed from the executors' disks at once. options are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(_REMOVE_SHUFFLED, None)
    spark.conf.set(_REMOVE_SHUFFLED, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLED)
        else:
            spark.conf.set(_REMOVE_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)
