"""Session settings and shared storage locations.

Jobs write intermediate and result tables under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "moodlens.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "moodlens", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and skew-join handling on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must come from ``spark.checkpoint.dir``; a missing
    setting is an error there because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder such as HDFS or S3")
        configured = tempfile.mkdtemp(prefix="moodlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when the caller names none."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    return _strip_scheme(ensure_checkpoint_dir(spark)).rstrip("/") + "/moodlens-tables"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


_SHIPPED: set = set()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` on whatever file system it names, unless it is there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors (pandas UDFs) need the package there. When
    it is not installed on the workers, a zip of it is added with ``addPyFile``,
    which Spark distributes to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    base = output_root(spark)
    folder = base if "://" not in base else tempfile.mkdtemp(prefix="moodlens-code-")
    os.makedirs(os.path.join(folder, "_code"), exist_ok=True)
    target = os.path.join(folder, "_code", f"moodlens-{sc.applicationId}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("moodlens", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
