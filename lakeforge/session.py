"""Session helpers: building a session and locating the shared work folder.

Library functions use the caller's session.  Intermediate results that must
survive the loss of an executor are written under the folder the cluster names
in ``spark.checkpoint.dir``; nothing is kept on a machine-local disk.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints of iterative jobs go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "lakeforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on, whose workers know this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, once per application; they run parts of it."""
    application, folder = spark.sparkContext.applicationId, os.path.dirname(os.path.abspath(__file__))
    if application not in _shipped and os.path.isdir(folder):
        archive = os.path.join(tempfile.mkdtemp(prefix="lakeforge-"), "lakeforge")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), "lakeforge"))
        _shipped.add(application)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  If neither
    is set, a session on one machine uses a new temporary folder; on a cluster, where
    executors could not share it, that is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="lakeforge-")
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. for a job's output tables."""
    return "/".join([shared_dir(spark), "lakeforge", *parts])


def new_run_id() -> str:
    """A sortable, unique id for a load or a table version."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs (pointer jumping, boosting rounds) so that plans do
    not grow with the number of iterations and lost executors recompute only
    from the last checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
