"""Session helpers: a local session for tests and tools, and shared folders.

Jobs that write tables or cut lineage need a folder that every executor can
reach.  On a cluster that folder is named by ``spark.checkpoint.dir``; it is
read from the session and never replaced.  Only when it is unset (a local
test session) is a fresh private folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ecotable") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is ``spark.checkpoint.dir`` when set, else the folder given to
    ``setCheckpointDir``.  A local session without either gets one private
    folder per process; a cluster has no such folder and fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    if "dir" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["dir"] = tempfile.mkdtemp(prefix="ecotable-")
    return _LOCAL_FALLBACK["dir"]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it uses."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(shared_dir(spark), "checkpoints")
    sc.setCheckpointDir(folder)
    return folder


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def output_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A path without files for a table: under ``output_dir`` if given, else in a new folder of the shared folder.

    Nothing that stands in ``output_dir`` is ever removed: a second run writes
    ``name-2``, and so on, each of them a whole result.
    """
    if output_dir:
        first, run = f"{output_dir.rstrip('/')}/{name}", 1
        while _exists(spark, path := first if run == 1 else f"{first}-{run}"):
            run += 1
        return path
    return f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}/{name}"
