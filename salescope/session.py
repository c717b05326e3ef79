"""Session settings and the shared folder where jobs write their tables.

Jobs that produce tables (month layouts, quarantines, streaming sinks and their checkpoints)
write under the folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach. Each run takes its own sub-folder, so reruns never collide and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "salescope"


def build_session(app_name: str = "salescope", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the library's plans assume.

    Adaptive execution re-plans joins from runtime sizes and splits skewed partitions; the
    session time zone is UTC so dates derived from load timestamps do not depend on the
    machine. Extra ``conf`` entries override these.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is read first, then the SparkContext's checkpoint folder. When
    neither is set, a local session uses a folder under its warehouse location and registers it as
    the checkpoint folder, so ``DataFrame.checkpoint()`` works too. On a cluster that folder may be
    out of the executors' reach, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
