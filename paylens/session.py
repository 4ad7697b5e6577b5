"""Session helpers: a tuned local session, the shared work folder, scoped settings."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app_name: str = "paylens",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution on, no UI."""
    builder = SparkSession.builder.master(master) if master else SparkSession.builder
    builder = (
        builder.appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a local-mode session without that setting
    gets a fresh temporary folder, which is also registered as its checkpoint
    folder so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir places checkpoints in a random child of the given folder
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="paylens-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    work_root(spark)  # makes sure checkpoints have a home as well
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, label: str) -> str:
    """The standing folder of a job's datasets under the work root; each run replaces what is in it."""
    return f"{work_root(spark)}/{label}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: register the work root if nothing is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[SparkSession]:
    """Apply SQL settings for the duration of a block, then restore the old values."""
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df):
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    Used where one computed layout (a range partitioning, per-partition row
    indexes) is read by two branches of a plan: both must see the same rows
    in the same partitions, which recomputing the layout cannot promise.
    The checkpoint lives in the shared checkpoint folder, so it survives the
    loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextlib.contextmanager
def reused(df, level=None):
    """Persist a DataFrame for several actions, then release it.

    with reused(joined_totals) as totals:
        answers = ...  # every action on totals reads the stored copy

    Lost blocks are recomputed from lineage, so results survive executor loss.
    """
    from pyspark import StorageLevel

    stored = df.persist(level or StorageLevel.MEMORY_AND_DISK)
    try:
        yield stored
    finally:
        stored.unpersist()


def skew_session(spark: SparkSession, factor: float | None = None, threshold: str | None = None,
                 advisory: str | None = None, broadcast: bool = False) -> SparkSession:
    """A child session that splits oversized join partitions at run time.

    A join partition over `factor` times the median and over `threshold` is
    split into pieces near `advisory` bytes; what is not given stays as the
    caller's session has it. The settings live on the child session (which
    shares the cluster and cached data) and never leak into the caller's.
    """
    child, prefix = spark.newSession(), "spark.sql.adaptive."
    given = {
        "skewJoin.skewedPartitionFactor": factor,
        "skewJoin.skewedPartitionThresholdInBytes": threshold,
        "advisoryPartitionSizeInBytes": advisory,
    }
    settings = {prefix + key: spark.conf.get(prefix + key) if value is None else str(value)
                for key, value in given.items()}
    settings |= {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone"),
        prefix + "enabled": "true",
        prefix + "skewJoin.enabled": "true",
        # totals after the join must not keep Spark from splitting it
        prefix + "forceOptimizeSkewedJoin": "true",
    }
    if not broadcast:
        settings |= {prefix + "autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        child.conf.set(key, value)
    return child
