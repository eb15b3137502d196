"""Session helpers: building a session for command-line runs and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.storagelevel import StorageLevel

# Settings that every job of the library expects. Adaptive execution re-plans joins from measured
# sizes (broadcast only below the threshold, sort-merge beyond it) and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "courtside", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults; `master` is only set when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, where lineage is cut and stages are kept.

    When the session names none and runs in local mode, a fresh folder under the system temporary
    directory is taken and registered. On a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-ckpt-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself (`spark.checkpoint.dir`), stable across sessions.

    Stage tables that later sessions should find (stored grid results, stage folders keyed by
    input) live here; the per-session checkpoint folder is used when no folder is configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else checkpoint_root(spark)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stage tables, inside the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark reads it from (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries (files or folders) directly inside `folder`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def source_tag(spark: SparkSession, folder: str) -> str:
    """A short key of a folder's files: their names, sizes and times. It changes when any of them does."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root, found, files = str(fs.makeQualified(hpath)), [], fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next()
        found.append((str(file.getPath()).removeprefix(root), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16]


def cut_lineage(df):
    """Write `df` to the shared checkpoint folder and return the checkpointed DataFrame.

    The rows are persisted first, so the checkpoint write reads them instead of computing them a
    second time; once written, the persisted copy is released and reads come from the checkpoint,
    which survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
