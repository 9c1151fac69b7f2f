"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast
# choice, partition coalescing, skewed-partition splitting), Arrow batches for
# the few Python steps, UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "shelfwise",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    own = {"spark.sql.shuffle.partitions": str(shuffle_partitions)} if shuffle_partitions else {}
    for key, value in {**RECOMMENDED_CONF, **own, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package_code()
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; the
    jobs refuse to invent one there.  Only in local mode, where the driver is
    the only machine, is a fresh private folder created when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is unset: set it to a shared folder (for example on HDFS or "
                           "object storage) before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder for tables and models a job writes.

    With ``unique`` a fresh sub-folder is used, so concurrent runs never
    overwrite each other.
    """
    return "/".join([checkpoint_dir(spark), "shelfwise", *parts, *([uuid.uuid4().hex] if unique else [])])


def ship_package_code() -> None:
    """Send this package's Python functions to workers by value.

    Workers then need no installed copy of the package (useful for local
    runs and notebooks); a cluster deployment may instead install it or ship
    it with ``--py-files``.
    """
    import shelfwise
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(shelfwise)
