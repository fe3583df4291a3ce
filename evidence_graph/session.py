"""Session helpers: a local session for tests and tools, and the shared working folder.

Jobs that cut lineage or persist intermediate tables write under the folder named by the
session's ``spark.checkpoint.dir`` — on a cluster, a shared file system every executor can
reach. Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "evidence_graph") -> SparkSession:
    """A local session configured for the jobs of this library."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``), set up for checkpoints.

    When the setting is absent and the session is local, a private temporary folder is used;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        key = id(sc)
        if key not in _LOCAL_DIRS:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="evidence-graph-")
        configured = _LOCAL_DIRS[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared folder for one run of a job that writes tables."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as a table in the shared folder.

    For rows that are read several times. Unlike a checkpoint the table is compressed, and each
    reader takes only the columns it needs.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(path: str) -> str:
    """A new, never-existing folder ``<path>/version=<UTC time>-<id>``.

    Jobs that publish a whole table write each run to a new version instead of replacing
    the previous one; readers take the latest version (the names sort by time).
    """
    stamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return os.path.join(path, f"version={stamp}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest ``version=...`` folder under ``path`` written completely, or None."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(fs_path)
        if st.getPath().getName().startswith("version=") and committed(spark, os.path.join(path, st.getPath().getName()))
    )
    return os.path.join(path, names[-1]) if names else None


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Spark's JVM sees them."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder ``path`` holds at least one visible data file.

    A folder left by a failed write holds only hidden ``_temporary`` entries and counts as
    empty.
    """
    hpath, fs = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))
