"""Session helpers: a local session for tests and tools, and shared scratch space.

Jobs that cut lineage or keep streaming progress write into the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage every
executor can reach.  The folder is read from the session; only a local-mode
session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("screenprep")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir is None:
        checkpoint_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/screenprep-{name}-{uuid.uuid4().hex}"


def at_once(spark: SparkSession, steps: Sequence[Callable[[], Result]], then: Callable[[Result], object] = lambda result: None) -> None:
    """Run independent steps side by side, so that the jobs of one use the cores that another leaves idle.

    ``then`` gets their results in the given order.  A failure is raised only
    when no step is running any more, so nothing is written afterwards.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            then(running.result())
