"""Session settings and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vigil", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset so spark-submit decides, and set
    ``spark.checkpoint.dir`` to a shared folder (see :func:`work_dir`).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write snapshots, checkpoints and tables to.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh temporary folder, since
    a machine-local folder is unusable by executors of a real cluster.
    """
    folder = _checkpoint_dir(spark)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="vigil-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder owned by this application run, below :func:`work_dir`."""
    app = spark.sparkContext.applicationId
    return "/".join([work_dir(spark), f"vigil-{app}", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job invocation (a stream checkpoint, a store)."""
    return run_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def data_run_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder of this run for what belongs to the data in ``data_dir``."""
    return run_dir(spark, f"data-{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:12]}", *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (pandas UDFs, state functions).

    A cluster job normally passes the package with ``--py-files``; when the
    workers cannot import it yet, it is zipped once per application and
    added with ``addPyFile``, which distributes it to every executor.
    """
    from pyspark import SparkContext

    spark = spark or SparkSession.getActiveSession()
    context = spark.sparkContext if spark is not None else SparkContext._active_spark_context
    if context is None:
        return
    app = context.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="vigil-pkg-"), "vigil.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    context.addPyFile(archive)
    _SHIPPED.add(app)
