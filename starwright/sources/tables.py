"""Helpers for input tables stored as ``<folder>/<name>.parquet`` and for small literal DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starwright.errors import DataQualityError

_MIN_BYTES_PER_TASK = 128 * 1024


def table_location(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``. The table may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``DataQualityError`` listing the missing columns if ``df`` lacks any of ``columns``."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise DataQualityError(
            f"Declared columns are absent from the input: {', '.join(missing_columns)}"
        )


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the required columns of an input table."""
    df = spark.read.parquet(table_location(folder, name))
    require_columns(df, columns)
    return df if df.columns == list(columns) else df.select(*columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, it is derived from the file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_input(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition an input with few partitions so expensive parsing uses idle cores. Large inputs aren't shuffled."""
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_tasks, *id_columns)
        if num_tasks > 1 and num_tasks >= 2 * df.rdd.getNumPartitions()
        else df
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan as a literal. Columns omitted from a row are null."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), ArrayType(row_type)))
    )
    return df if rows else df.limit(0)
