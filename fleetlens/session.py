"""Session settings and the shared work folder used for materialised state.

Jobs that must survive executor loss cut lineage by writing tables into the
folder the cluster names in ``spark.checkpoint.dir``. That folder is read from
the session; it is only chosen here when the session is a local one that has
none (tests, a laptop run).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` must be set. A local session without
    one gets a fresh folder under the system temp directory, once per process.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleetlens jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="fleetlens-checkpoint-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[app])
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` inside the checkpoint root."""
    return f"{checkpoint_root(spark)}/fleetlens/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetlens`` importable on Python workers (like ``--py-files``).

    Operators that run Python on executors call this; it zips the package
    once per application and adds it with ``addPyFile``. The archive is code,
    not data: it is built on the driver and Spark serves it to every
    executor, so it needs no shared folder. When the package is installed on
    the workers already, the added copy is harmless.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="fleetlens-pyfiles-")
    archive = os.path.join(out_dir, "fleetlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with
    its lineage cut, for results that several later steps read.

    Writing a checkpoint runs the plan a second time unless its rows are
    kept, so they are persisted for the write and released afterwards; the
    result reads the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
