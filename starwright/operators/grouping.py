"""Multi-stage aggregations. Each stage partially aggregates its rows before the shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.reshaping import with_null_row
from starwright.sources.scratch import checkpoint

_COARSE_BUCKETS = 1 << 16


def mode_per_group(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent combination of values for each key. Ties resolve to the smallest."""
    counts = df.groupBy(*keys, *value_columns).count()
    mode = F.min(F.struct(F.negative("count"), *value_columns)).alias("winner")
    return (
        counts.groupBy(*keys)
        .agg(mode)
        .select(*keys, *[f"winner.{column}" for column in value_columns])
    )


def cube_non_null_keys(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Cube pre-aggregated totals over the keys. A null key in the result always means "all".

    Input rows with a null key therefore count only where that key is rolled up. The grand total row
    always exists. Pass totals with one row per key combination, since the cube expands every row.
    """
    has_valid_keys = reduce(
        and_, [(F.grouping(key) == 1) | F.isnotnull(key) for key in keys]
    )
    cube = (
        with_null_row(totals).cube(*keys).agg(*measures, has_valid_keys.alias("_known"))
    )
    return cube.filter("_known").drop("_known")


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values found in at least ``min_share`` of the rows, with their ``count`` and the ``total`` row count.

    The first pass counts hash buckets instead of values. Only a bucket that meets the threshold can
    contain a frequent value, and there are at most ``1 / min_share`` such buckets, so the second pass
    computes exact counts while shuffling a small fraction of the distinct values.
    """
    bucketed = df.select(
        column, F.pmod(F.xxhash64(column), F.lit(_COARSE_BUCKETS)).alias("bucket")
    )
    bucket_counts = checkpoint(bucketed.groupBy("bucket").count())
    total = bucket_counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") >= min_share * total
    candidates = bucketed.join(
        F.broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
    )
    return (
        candidates.groupBy(column)
        .count()
        .filter(is_frequent)
        .withColumn("total", F.lit(total).cast("bigint"))
    )
