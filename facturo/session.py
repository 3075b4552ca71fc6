"""Session and working-folder helpers.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh private folder, so tests run without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: For each open ``temporary_tables`` block, the folders written in it so far.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())
#: Whether Spark deletes the shuffle files of a query when it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "facturo",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the settings the library relies on.

    AQE re-plans joins at runtime (broadcast when a side turns out small,
    split skewed partitions such as the one hot customer), the session time
    zone is UTC so timestamps do not depend on the machine, and the web UI
    stays off.  The number of shuffle partitions is the cluster's own unless
    one is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local session gets a new private folder; a cluster session must name a
    shared folder, since executors on other machines cannot see a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every "
                "executor can reach (for example on HDFS or object storage)")
        configured = tempfile.mkdtemp(prefix="facturo-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts lineage so that a lost executor costs no recomputation, and
    gives the planner true sizes: later joins can be broadcast when small and
    split when a key is hot.  What was shuffled for the table is deleted once it
    is written, so a chain of tables takes the disk of its largest step.  With
    ``keep``, the table outlives the innermost ``temporary_tables`` block.
    """
    path = work_dir(df.sparkSession, purpose)
    open_blocks = _blocks.get()[:-1] if keep else _blocks.get()
    if open_blocks:
        open_blocks[-1].append(path)
    with _shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as it ends."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside the block when it ends.

    A result that is used after the block has to be stored with ``keep``.
    """
    made: list[str] = []
    token = _blocks.set((*_blocks.get(), made))
    try:
        yield
    finally:
        _blocks.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
