"""Session settings and the shared work folder.

Jobs that write intermediate tables (snapshots, streaming state, iterative
plans) put them under the folder the cluster names in spark.checkpoint.dir, so
that any executor can read them after a loss.  A session without that setting
is only accepted in local mode, where a fresh temporary folder is created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "chainlens",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no UI.

    hugeMethodLimit 8000 matches HotSpot's limit for compiling a method: wider
    generated stages (the parsing of many text columns) then fall back to
    per-expression code that the JIT does compile, instead of running interpreted.
    """
    b = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from spark.checkpoint.dir.

    If the setting is unset and the session runs in local mode, a new temporary
    folder is made and recorded in the session (and as the RDD checkpoint dir).
    On a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster")
        root = tempfile.mkdtemp(prefix="chainlens-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


_LOCAL_ROOTS: dict[str, str] = {}


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "chainlens", job, uuid.uuid4().hex)
