"""Idempotent table sinks for ``foreachBatch``.

A result table is a folder of versions ``v<batch id>``; each micro-batch writes
one complete version, and readers take the newest finished one. Re-running a
batch after a restart rewrites the same version from the same inputs, so a
stop at any point neither loses nor double-counts rows. An upsert merges the
batch's changed keys into the previous version: keys absent from the batch keep
their rows, present keys are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def finished_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids of the complete versions of a table folder, ascending."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{PREFIX}{batch_id:012d}"


def read_latest(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """The newest finished version of a table folder (empty with ``schema`` when none)."""
    versions = finished_versions(spark, table_dir)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no finished version under {table_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(table_dir, versions[-1]))


class VersionedTable:
    """A ``foreachBatch`` writer that keeps one version per micro-batch and
    removes versions it wrote itself once two newer ones exist."""

    def __init__(self, table_dir: str, keys: list[str] | None = None):
        self.table_dir = table_dir.rstrip("/")
        self.keys = keys
        self._written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.persist()  # read twice below; stateful work must run once
        if self.keys:
            earlier = [v for v in finished_versions(spark, self.table_dir) if v < batch_id]
            if earlier:
                previous = spark.read.parquet(version_path(self.table_dir, earlier[-1]))
                kept = previous.join(batch.select(*self.keys).distinct(), self.keys, "left_anti")
                batch = kept.unionByName(batch)
        batch.write.mode("overwrite").parquet(version_path(self.table_dir, batch_id))
        fresh.unpersist()
        self._written.append(batch_id)
        for old in self._written[:-2]:
            fs, p, _ = _fs(spark, version_path(self.table_dir, old))
            fs.delete(p, True)
        self._written = self._written[-2:]
