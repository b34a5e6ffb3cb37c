"""Where result tables, stream checkpoints and progress records live.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``;
the library keeps everything it writes below it unless a caller passes an
explicit root.  Library code never deletes: every batch run writes its table
into a new ``run=<id>`` folder and readers take the newest complete run, so a
failed or concurrent run can never damage the table a reader sees.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_CONF = "spark.checkpoint.dir"
TABLES_CONF = "spark.eventlens.tables.dir"


def shared_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder results are written to: ``root``, the tables setting, or the checkpoint dir."""
    if root:
        return root.rstrip("/")
    for key in (TABLES_CONF, SHARED_DIR_CONF):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("" if key == TABLES_CONF else "/eventlens")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/eventlens"
    # The table location is not used as a fallback: by default it is a folder on the
    # driver's local disk, which executors on other machines cannot read.
    raise RuntimeError(
        f"no shared folder: set {SHARED_DIR_CONF} (or {TABLES_CONF}) on the session, "
        "or pass an explicit root")


def input_key(*paths: str) -> str:
    """A short stable name for a set of inputs, to keep their checkpoints apart."""
    digest = hashlib.sha1("\n".join(paths).encode()).hexdigest()
    return digest[:12]


def table_path(spark: SparkSession, name: str, folder: str, out_root: str | None = None) -> str:
    """Where the result table ``name`` of the input ``folder`` is kept; each input has its own."""
    return f"{shared_root(spark, out_root)}/{name}/{input_key(folder)}"


def new_run_id() -> str:
    """Run ids sort by start time, so the newest run is the greatest id."""
    now = time.time_ns()
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime(now // 10**9))}{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def balanced(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with a rebalance hint on the write layout (adaptive execution sizes the tasks)."""
    if df.isStreaming:
        return df
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


def write_run(df: DataFrame, table_path: str, partition_by: tuple[str, ...] = (),
              sort_within: tuple[str, ...] = (), rebalance: bool = True) -> str:
    """Write ``df`` as a new run of the table at ``table_path``; return the run folder.

    ``partition_by`` lays the run out by key (e.g. ``day``) so that readers of
    one key prune the rest.  The ``rebalance`` hint lets adaptive execution
    size the write tasks: small outputs are coalesced into few files, and a
    key holding a large share of the rows is split over several tasks
    instead of landing in one.  Without ``rebalance`` each task writes the rows it
    has, which saves a shuffle where they already lie together.
    """
    run_id = new_run_id()
    run_path = f"{table_path}/run={run_id}"
    writer_df = balanced(df, partition_by) if rebalance else df
    if sort_within:
        writer_df = writer_df.sortWithinPartitions(*partition_by, *sort_within)
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run_path)
    # The run counts as complete only once this record exists.
    df.sparkSession.range(0, 1, 1, 1).select(F.lit(run_id).alias("run_id")).write.mode("errorifexists") \
        .parquet(f"{table_path}/_runs/run={run_id}")
    return run_path


def read_run(spark: SparkSession, run_path: str) -> DataFrame:
    return spark.read.parquet(run_path)


def save_and_reload(df: DataFrame, table_path: str, partition_by: tuple[str, ...] = (),
                    columns: list[str] | None = None, rebalance: bool = True) -> DataFrame:
    """Write a run of the table and return it read back, in ``columns`` order.

    Reading back cuts the lineage: callers build on the stored table rather
    than recomputing the plan.
    """
    cols = columns or df.columns
    run_path = write_run(df, table_path, partition_by, rebalance=rebalance)
    # The written schema is passed back so partition columns keep their types.
    return df.sparkSession.read.schema(df.schema).parquet(run_path).select(*cols)


def if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where its path does not exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_run(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest complete run of a table, or None when the table has none."""
    runs = if_exists(lambda: spark.read.schema("run_id string").parquet(f"{table_path}/_runs"))
    newest = runs.agg(F.max("run_id")).first()[0] if runs is not None else None
    if not newest:
        return None
    return spark.read.parquet(f"{table_path}/run={newest}")
