"""Session settings and the shared scratch folder used by jobs.

Jobs that write intermediate tables, stream checkpoints or sink output put
them under ``spark.checkpoint.dir``: on a cluster that setting names a shared
file system folder (HDFS, S3, ...) visible to every executor.  Only when it is
unset and the session runs in local mode does :func:`scratch_root` fall back
to a fresh folder on this machine (tests and single-machine runs); on a
cluster an unset value is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on.  AQE re-plans joins and partition counts from
#: runtime sizes (a broadcast is only chosen after the side has been measured)
#: and splits skewed shuffle partitions; all times are interpreted in UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",  # an overflow is an error, not a wrong sum
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs of this package."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs need to an existing session
    and make this package importable by the session's Python workers."""
    for key, value in JOB_CONF.items():
        if key == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        spark.conf.set(key, value)
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application.

    Functions run by pandas UDFs are pickled by reference to their module,
    so executors must be able to import ``ledgerline``.  When it is not
    installed there, a zip of the package is added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="ledgerline-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "ledgerline"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data (``spark.checkpoint.dir``).

    The value is read from the session.  When it is unset on a local-mode
    session a new folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            # Set as a runtime option only: register it for checkpoint() too.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables on a cluster")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the scratch root for one run of a job."""
    root = scratch_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def run_id() -> str:
    """A short unique token for names of per-run catalog objects."""
    return uuid.uuid4().hex[:12]


def to_uri(path: str) -> str:
    """A path as a URI for non-Spark file clients: ``file:/x`` and plain
    ``/x`` become ``file:///x``; other schemes pass through."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if "://" in path:
        return path
    return "file://" + os.path.abspath(path)
