"""Session helpers: building a session, and where jobs may write."""

from __future__ import annotations

import atexit
import contextlib
import os
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Drops the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tablewise", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, UI off."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode (tests, a laptop)
    a fresh folder is created and registered when it is missing.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="tablewise-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "jobs", job, uuid.uuid4().hex)


def _remove(path: str) -> None:
    jvm = SparkContext._jvm
    if jvm is None:
        return
    with contextlib.suppress(Exception):  # the JVM may be gone when Python ends
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new shared folder for intermediate files; it is removed when Python ends."""
    path = job_dir(spark, job)
    atexit.register(_remove, path)
    return path


def saved(df: DataFrame, job: str = "tables") -> DataFrame:
    """Write an intermediate result as Parquet to the shared folder and return
    the written table.

    A lost executor then costs no recomputation, later joins know the table's
    size, and the shuffle files behind it are dropped at once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a reused intermediate result to the shared folder and continue
    from the written copy, cutting its lineage."""
    return saved(df)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, as tables of several part files are."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, time of the last change and size of a file, or of each file in a folder."""
    fs, p = _fs(spark, path)
    return [(s.getPath().getName(), s.getModificationTime(), s.getLen()) for s in fs.listStatus(p) if s.isFile()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
