"""Session settings and the shared working folder used for checkpoints and staged writes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution (runtime broadcast of small join sides, partition
# coalescing and skew-join splitting of hot keys) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "cuvee") -> SparkSession:
    """A local session for tests and single-machine runs."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    b = b.config("spark.driver.memory", os.environ.get("CUVEE_DRIVER_MEMORY", "8g"))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by spark.checkpoint.dir.

    On a cluster the setting must be given. Only a local-mode session without the setting gets a fresh
    folder of its own under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            # named as a session setting only: register it so DataFrame.checkpoint() writes there too
            sc.setCheckpointDir(current)
    if current:
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="cuvee-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().removeprefix("file:")


def computed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder for all that read them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
