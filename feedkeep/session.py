"""Session helpers: the settings the library relies on and shared work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Times in the feeds carry no zone and mean UTC; every parse and every
# date/hour derivation in the library assumes a UTC session.
UTC = "UTC"


def build_session(master: str | None = "local[*]", app: str = "feedkeep",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    AQE stays on so joins pick broadcast or sort-merge from measured sizes
    and skewed partitions are split at run time. ``master=None`` keeps the
    master chosen by ``spark-submit``.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (seen keys, open windows) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


@contextmanager
def task_per_core(spark: SparkSession, setting: str) -> Iterator[None]:
    """Within this block, a setting that holds a number of tasks is at most the number of cores."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone the feed times are written in."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return conf or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Work that must outlive an executor (checkpoints, scratch tables) goes
    here, never to a machine-local temporary folder. Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    found = _checkpoint_dir(spark)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        found = tempfile.mkdtemp(prefix="feedkeep-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/feedkeep-work/{label}-{uuid.uuid4().hex[:12]}"
