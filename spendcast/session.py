"""Spark session settings and the shared work folder.

Jobs that write tables, models or streaming checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Local runs and
tests set that folder themselves before building the session.
"""

from __future__ import annotations

import datetime as _dt
import shutil
import tempfile
import uuid
from pathlib import Path
from threading import Lock

from pyspark import RDD
from pyspark.sql import SparkSession

# Settings every spendcast job expects; a cluster may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_SHIPPING = Lock()


def build_session(
    master: str = "local[*]",
    app_name: str = "spendcast",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` if none is set."""
    current = checkpoint_root(spark, required=False)
    if current:
        return current
    if not fallback:
        raise RuntimeError("spark.checkpoint.dir is not set and no fallback was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one.  A single-machine session (``local`` master) that
    names none gets a private scratch folder, since all of its tasks share
    one disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spendcast writes its tables under spark.checkpoint.dir; set it to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="spendcast-local-")
        spark.conf.set("spark.checkpoint.dir", root)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder.

    Every run writes to its own folder, so no run ever overwrites or deletes
    the output of another.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark).rstrip('/')}/spendcast/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def remove_checkpoint(rows: RDD) -> None:
    """Remove the files that Spark wrote for the checkpoint of ``rows``."""
    if folder := rows.getCheckpointFile():
        path = rows.context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(rows.context._jsc.hadoopConfiguration()).delete(path, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per session."""
    context, package = spark.sparkContext, Path(__file__).parent
    # Fits run side by side, and a file of the same name cannot be added twice.
    with _SHIPPING:
        if not any(url.endswith(f"/{package.name}.zip") for url in context.listFiles):
            target = Path(tempfile.mkdtemp(prefix="package-")) / package.name
            context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
