"""Session construction and the shared work folder.

Jobs that must cut lineage or store an intermediate table write under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be on a shared file system; only a local-mode session with nothing
configured gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tributary",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC time.

    The master and the number of shuffle partitions stay as the cluster or
    ``spark-submit`` sets them, unless given here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local-mode session gets a new temporary folder, which is
    also made the context's checkpoint folder; any other master must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_CONF} to a shared folder; tasks on other hosts "
                    "cannot see a machine-local temporary folder")
            root = tempfile.mkdtemp(prefix="tributary-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_path(spark: SparkSession, table: str, source: str) -> str:
    """The path of a table that a job keeps for the input folder ``source``.

    It stays the same from run to run, so that a new run replaces the table.
    Where ``spark.checkpoint.dir`` is set, this also holds across sessions.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/stored/{table}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once under the shared folder and reads it back, which cuts
    its lineage: a lost executor costs a re-read, not a recomputation."""
    path = work_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Large intermediate tables of one job, each deleted once nothing reads it any more.

    Only tables that this object wrote can be deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` like ``materialize`` and remembers where."""
        self.paths[name] = work_path(self.spark, name)
        df.write.option("compression", "zstd").parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def delete(self, name: str) -> None:
        """Deletes a stored table; whatever was computed from it must be stored by now."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
