"""Session helpers: building a session, materialising reused intermediates, size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a grid-derived table is no longer broadcast explicitly; Spark's own
# size-based join selection (and AQE) then decides.
DEFAULT_BROADCAST_ROWS = 2_000_000


def build_session(
    app_name: str = "seatile",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the library expects: UTC, ANSI on, AQE with skew handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, registered with the context."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        return None
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path ``<checkpoint folder>/<name>-<unique id>`` on the session's shared storage.

    Used by jobs that must write before they can return a result (published products, stream
    state). Fails when no checkpoint folder is configured, rather than falling back to local disk.
    """
    import uuid

    base = checkpoint_dir(spark) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass an output path")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Stage tables of the innermost ``stage_tables`` block of this thread.
_OWNED: ContextVar[list[str] | None] = ContextVar("stage_tables", default=None)


@contextmanager
def stage_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the stage tables that are written inside the block when it ends.

    Each block owns what its own thread wrote, so jobs in one process can't delete each other's stages.
    Results must be written or collected inside the block; frames that still read a stage fail afterwards.
    """
    paths: list[str] = []
    token = _OWNED.set(paths)
    try:
        yield
    finally:
        _OWNED.reset(token)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for written in paths:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
            path.getFileSystem(conf).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute an expensive intermediate once, for several later uses, and cut its lineage.

    With a shared checkpoint folder configured the frame is written there as a Parquet table (one
    job) and read back, which cuts lineage, survives the loss of executors and lets later jobs read
    only the columns and row groups they need. Without one, the frame is persisted to memory and disk
    on first use; lost blocks are then recomputed from lineage.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        path = shared_folder(spark, "stage")
        if (owned := _OWNED.get()) is not None:
            owned.append(path)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def keep(df: DataFrame) -> DataFrame:
    """Compute a small, grid-bounded frame once (axes, tiles, search buckets) for reuse.

    Same as ``materialize``: reusing a written frame keeps later plans short, which matters because
    these frames enter many joins.
    """
    return materialize(df)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when ``df`` is known to hold at most ``max_rows`` rows.

    Meant for tables whose size is bounded by the grid or by a parameter (axes, tiles, boxes),
    never for fact tables. ``rows`` is a known row count or upper bound; without it the rows are
    counted. Beyond the limit the frame is returned unhinted and Spark plans a shuffled join, with
    AQE splitting skewed partitions.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
