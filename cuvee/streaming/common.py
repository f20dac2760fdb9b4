"""Shared pieces of the streaming jobs: stream readers over table folders, versioned outputs that are
published atomically, and a runner that drains a stream to its end.

A job writes each micro-batch's result into its own version folder `v=<batch_id>` and then creates an
empty commit marker `_committed/<batch_id>`. Readers take the greatest committed version, so a reader
never sees a half-written version. A batch that is replayed after a failure rewrites its own version
folder only when its marker is absent, so replays are harmless. All paths go through the Hadoop file
system API, so the same code runs on local disk and on a cluster file system.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over table `name` under `base`: the folder `name.parquet/` (every file in it, oldest
    first), or the single file `name.parquet`. `files_per_batch` bounds each micro-batch."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


class VersionedOutput:
    """A folder of numbered versions of one result, each published by a commit marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/_committed/{version}"

    def committed(self) -> list[int]:
        fs, p = hadoop_path(self.spark, f"{self.root}/_committed")
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, self._marker(version))

    def latest(self) -> int | None:
        c = self.committed()
        return c[-1] if c else None

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> None:
        """Write `df` as version `version` and publish it (no-op when that version is already published)."""
        if self.is_committed(version):
            return
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.version_path(version))
        fs, p = hadoop_path(self.spark, self._marker(version))
        fs.create(p, True).close()

    def read_latest(self, schema=None) -> DataFrame | None:
        v = self.latest()
        if v is None:
            return None
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.version_path(v))

    def read_versions(self, versions: list[int], schema: str | None = None) -> DataFrame | None:
        """The union of the given versions, with the version number as column `v`; a schema must name that too."""
        if not versions:
            return None
        paths = [self.version_path(v) for v in versions]
        reader = self.spark.read.option("basePath", self.root)
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def read_all(self, below: int | None = None, schema: str | None = None) -> DataFrame | None:
        """The union of every published version (optionally only those below `below`)."""
        return self.read_versions([v for v in self.committed() if below is None or v < below], schema)


def run_to_end(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    stop_after_batches: int | None = None,
) -> StreamingQuery:
    """Process everything the stream holds now, micro-batch by micro-batch, through `on_batch`.

    With `stop_after_batches` the query is stopped after that many batches, as a failure would stop it;
    starting again with the same checkpoint resumes where it stopped.
    """
    done = {"n": 0}

    def handler(df: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and done["n"] >= stop_after_batches:
            raise _Stop()
        on_batch(df, batch_id)
        done["n"] += 1

    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    except Exception as e:
        if stop_after_batches is None or "_Stop" not in str(e):
            raise
    return q


class _Stop(Exception):
    """Raised inside a batch handler to stop a stream on purpose (a simulated failure)."""
