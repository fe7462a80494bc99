"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starwright.session import session_settings
from starwright.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]

_folder_lock = Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, and make it the checkpoint directory if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        scratch_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
        if scratch_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            scratch_dir = tempfile.mkdtemp(prefix="starwright-")
        if checkpoint_dir is None or not checkpoint_dir.startswith(
            filesystem.qualify_path(spark, scratch_dir)
        ):
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory. Jobs use this when no output location is given."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory, preserving its partitioning and order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back. The files are kept so lazy results stay valid."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_bucketed(
    rows: DataFrame, purpose: str, key: str, num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that joins and aggregations on it avoid a shuffle.

    Bucketing requires a catalog table, so one is temporarily registered in the current database.
    """
    spark = rows.sparkSession
    table_name = f"starwright_{uuid4().hex}"
    # By default, Parquet buffers 100 rows, however large, before its first page size check.
    writer = rows.write.bucketBy(num_buckets, key).option(
        "parquet.page.size.row.check.min", 1
    )
    writer.saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, purpose), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Unlike a checkpoint, a staged table supports column pruning and gives the planner accurate size statistics.
    The tables are written to a dedicated staging directory, which is deleted on exit.
    """
    staging_dir = new_scratch_path(spark, "staging")
    try:
        yield lambda rows: _write_and_read(rows, f"{staging_dir}/{uuid4().hex}")
    finally:
        fs, staging_path = filesystem.resolve(spark, staging_dir)
        fs.delete(staging_path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete a query's shuffle files as soon as it ends instead of on garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _write_and_read(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
