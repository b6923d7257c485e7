"""Session helpers: building a session and locating shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "eventide", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffle sizes at run time and splits
    skewed join partitions. The session time zone is UTC so that dates and
    printed times do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Remove checkpoint files once nothing references the checkpointed data.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        # Streaming state on local disk rather than on the heap, saved as changes to the last snapshot.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Also makes it the SparkContext checkpoint folder so ``DataFrame.checkpoint``
    works. Raises when the setting is missing: a machine-local fallback would
    lose data when an executor is lost.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers.

    Zips the package and adds it with ``addPyFile``. When the session names
    a shared checkpoint folder, the zip is copied there and executors fetch
    it from that folder; otherwise the driver serves it. Needed only when
    the package is not installed on the executors' Python.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if spark.conf.get("spark.eventide.shipped", "") == "1":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="eventide-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    if spark.conf.get(CHECKPOINT_CONF, None):
        shared = f"{scratch_path(spark, 'pyfiles')}/eventide.zip"
        jvm = sc._jvm
        target = jvm.org.apache.hadoop.fs.Path(shared)
        fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(True, True, jvm.org.apache.hadoop.fs.Path(zip_path), target)
        sc.addPyFile(shared)
    else:
        sc.addPyFile(zip_path)
    spark.conf.set("spark.eventide.shipped", "1")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where an expensive intermediate result (a decode, a watermark scan)
    feeds several later branches, which would otherwise each recompute it.
    Cutting the lineage also means a lost executor recomputes from the
    checkpoint, not from the raw input. Without ``spark.checkpoint.dir`` the
    frame is returned as is and later branches recompute it.
    """
    spark = df.sparkSession
    if not spark.conf.get(CHECKPOINT_CONF, None):
        return df
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
