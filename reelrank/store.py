"""Where jobs keep the tables they produce.

Every job that must keep a result (quarantined rows, train and holdout
tables, fitted effects, sweep tables) writes Parquet under one root folder.
On a cluster that root is the shared folder named by ``spark.checkpoint.dir``,
so written tables survive the loss of any executor and cut long lineages the
same way ``checkpoint()`` does. Nothing is written to a machine-local folder.

A ``Store`` hands out a fresh run folder per job run, so two runs never
overwrite each other's tables. ``VersionedTable`` is a small
upsert-by-rewrite table for results that are merged into over time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the directory set
    with ``SparkContext.setCheckpointDir``. Raises if neither is set, because
    a default on the local disk would not survive on a cluster.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "shared folder before running jobs that keep tables."
        )
    return root.rstrip("/")


def table_home(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a long-lived table kept for the inputs in ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/reelrank/tables/{tag}/{name}"


class Store:
    """A folder of Parquet tables written by one job run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Store":
        """A new, empty run folder for ``job`` under the checkpoint root."""
        run = f"{job}-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{checkpoint_root(spark)}/reelrank/{run}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        sort_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back.

        Reading back cuts the lineage: later stages start from the stored
        files, and a lost executor costs only a re-read, not a recompute.
        ``sort_by`` sorts within each output task so Parquet row-group
        statistics let filters on those columns skip data.
        """
        out = df
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def child(self, name: str) -> "Store":
        return Store(self.spark, self.path(name))


class VersionedTable:
    """A table kept as numbered snapshots, each one a full Parquet folder.

    ``upsert`` reads the newest snapshot, combines it with new rows and writes
    the next snapshot; readers always see a complete snapshot. Writing a
    snapshot number that already exists overwrites it with the same content,
    which makes a replayed micro-batch or a re-run harmless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        found = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            ):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self, before: int | None = None) -> int | None:
        """The newest complete snapshot, or the newest one older than ``before``."""
        return max((v for v in self._versions() if before is None or v < before), default=None)

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        return self.read(version)


def upsert_rows(table: VersionedTable, rows: DataFrame, key: list[str]) -> DataFrame:
    """Write a new snapshot: the old rows whose key is not in ``rows``, plus ``rows``."""
    old = table.read()
    merged = rows
    if old is not None:
        merged = old.join(rows.select(*key), key, "left_anti").unionByName(rows.select(*old.columns))
    latest = table.latest_version()
    return table.write(merged, 0 if latest is None else latest + 1)
