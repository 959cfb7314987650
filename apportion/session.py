"""Spark session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, exact ANSI arithmetic, and
# adaptive execution so skewed join partitions are split at run time.
# The planner never broadcasts on a file-size estimate (a compressed file says
# little about its size in memory); jobs broadcast dimensions whose row count
# they have checked, and adaptive execution may still broadcast a side whose
# shuffled size it has measured.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "apportion",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in spark.checkpoint.dir, if any."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    return value or None


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder.

    Jobs that need intermediate tables (to cut lineage, or to stage data) write
    them here, so that every executor sees them and a lost executor loses
    nothing that the job cannot reread. Where spark.checkpoint.dir is unset, a
    temporary folder serves a session whose executors all run in this process;
    on a cluster other machines could not read it, so that is an error.
    """
    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write intermediate "
                "tables need a folder that all executors share"
            )
        base = tempfile.mkdtemp(prefix="apportion-")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """frame written once to the shared scratch folder and read back, for
    results that several outputs of a job use."""
    path = scratch_root(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
