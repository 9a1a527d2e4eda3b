"""Session settings and the shared working folder.

The engine expresses every job as DataFrame plans, so most tuning is plain Spark configuration: adaptive query
execution re-plans joins and partition counts from measured shuffle sizes, splits skewed join partitions and only
turns a join into a broadcast when the measured side is small.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs assume. Times are UTC throughout; ANSI mode stays on so that bad casts fail loudly.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``). It must be
    on storage every executor can reach; a machine-local folder would lose data when an executor goes away.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    try:
        conf_dir = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        conf_dir = None
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        # The context appends a random folder to the configured one; keep the configured parent.
        return current.get().rsplit("/", 1)[0]
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh scratch folder serves it.
        folder = tempfile.mkdtemp(prefix="liftlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "No shared folder is configured: set spark.checkpoint.dir to a folder on shared storage."
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/liftlens/{name}-{uuid.uuid4().hex[:12]}"
