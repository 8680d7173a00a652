"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORAGE_ROOT_CONF = "caclens.storage.root"


def build_session(master: str | None = None, app_name: str = "caclens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    ANSI mode stays on so bad casts fail loudly, adaptive execution is on so
    shuffles coalesce and skewed joins split at run time, and the session
    time zone is UTC so dates taken from timestamps do not depend on the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Folder that holds the stored tables of this library.

    Taken from ``caclens.storage.root`` when set, else a ``caclens`` folder
    inside the session's warehouse directory.  On a cluster either must lie on
    storage that every executor can reach.
    """
    root = spark.conf.get(STORAGE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/caclens"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the one already set on the
    SparkContext).  Only when the session names none is a folder under the
    storage root used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = f"{storage_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    """A sortable id for one run: nanoseconds since the epoch plus a random tail."""
    import time

    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

