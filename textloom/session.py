"""Session and work-folder helpers.

Jobs that write tables or checkpoints need a folder every executor can reach.
On a cluster that is the shared folder named by ``spark.checkpoint.dir``; the
helpers here read it from the session and only fall back to a fresh local
folder when the session runs in local mode and nothing was configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "textloom") -> SparkSession:
    """A local session configured the way the test suite and benchmarks use it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.pythonUDF.arrow.enabled", "true")
        .getOrCreate()
    )


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf_dir or None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Uses the session's checkpoint folder.  Only a local-mode session without
    one gets a fresh temporary folder, which is then also registered as the
    checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="textloom-work-")
    spark.sparkContext.setCheckpointDir(local)
    return _configured_checkpoint_dir(spark) or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/textloom-runs/{job}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)
