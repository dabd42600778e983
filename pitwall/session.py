"""Spark session defaults and the shared storage root.

Jobs never pick a machine-local folder on their own: durable output goes under
the folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent (a laptop, a unit test) is a private folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that timestamps built from date and
# time text mean the same everywhere, and adaptive execution so that join
# strategies, partition counts and skewed partitions are re-planned from
# runtime sizes. A join side is broadcast only when its measured size is under
# spark.sql.autoBroadcastJoinThreshold, or by a hint if it has a row per delivery at most.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pitwall",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for durable job output and lineage cuts.

    Read from ``spark.checkpoint.dir``; set to a fresh private folder only
    when the session has none (local runs and tests).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pitwall-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A short unique name for one run's folders and databases."""
    return uuid.uuid4().hex[:10]
