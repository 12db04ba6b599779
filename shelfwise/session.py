"""Spark session settings the jobs are written for, and the shared work folder.

Adaptive execution re-plans joins from run-time sizes, coalesces small
shuffle partitions and splits skewed ones; the chain's best seller alone
carries about a tenth of all receipt lines, so skew-join splitting matters.
Jobs that need to cut lineage or stage data write under the folder the
cluster names in ``spark.checkpoint.dir``; a test session may set its own.

Broadcasts follow two rules.  The static planner never broadcasts on its own,
because it sizes tables from compressed file sizes, which can understate a
fact table by an order of magnitude.  A join side is broadcast either
because a row count proved it small (dimension tables, see
``bounded_broadcast``) or because adaptive execution measured its actual
shuffle output below the adaptive threshold at run time.

Exchanges begin with at least ``LEAST_PARTITIONS`` parts, of which adaptive
execution merges small ones.  A session made for few cores would otherwise deal
any number of receipt lines to a handful of tasks, which then sort on disk.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are planned for; safe to set on a live session.
JOIN_PLANNING_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # Receipt lines take over twenty times as much memory while they are joined and grouped.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
}

# Up to this many parts, Spark writes an exchange without sorting it first.
LEAST_PARTITIONS = 200
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

RECOMMENDED_CONF: dict[str, str] = {
    **JOIN_PLANNING_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def apply_join_planning(spark: SparkSession) -> None:
    """Set the join-planning settings above on a running session; a chosen number of first parts stays."""
    for key, value in JOIN_PLANNING_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(INITIAL_PARTITIONS, None) is None:
        most = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
        spark.conf.set(INITIAL_PARTITIONS, str(most))


def build_session(
    master: str | None = None,
    app_name: str = "shelfwise",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, the same in every session, or the one set on the context."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return root


def run_id() -> str:
    """A fresh, sortable name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def kept_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder where a job keeps its state for ``source``; later sessions go on from there."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/shelfwise/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder path under the shared checkpoint folder, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "shelfwise", *parts, run_id()])
