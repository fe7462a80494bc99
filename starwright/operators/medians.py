"""Distributed exact medians. Spark's built-in ``median`` buffers all of a group's distinct values in one task."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.ordering import with_running_counts

# Up to this many distinct values (e.g. ages), the median is computed from the histogram on the driver.
SMALL_HISTOGRAM_THRESHOLD = 4096


def _histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.groupBy(*keys, column).count().filter(F.isnotnull(column))


def group_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``count`` and ``median`` of each group's non-null values. Even counts average the middle two."""
    counts = with_running_counts(_histogram(df, keys, column), keys, F.col(column))
    count_before = F.col("count_before")
    count_total = F.col("count_total")
    middle_values = counts.filter(
        (2 * count_before <= count_total)
        & (2 * (count_before + F.col("count")) >= count_total)
    )
    return middle_values.groupBy(*keys).agg(
        F.max(count_total).alias("count"),
        (F.min(column) / 2 + F.max(column) / 2).alias("median"),
    )


def median(df: DataFrame, column: str) -> float | None:
    """Return the median of a column's non-null values, or None if there are none."""
    histogram = (
        _histogram(df, [], column).orderBy(column).take(SMALL_HISTOGRAM_THRESHOLD + 1)
    )
    if not histogram:
        return None
    if len(histogram) > SMALL_HISTOGRAM_THRESHOLD:
        return group_medians(df, [], column).first()["median"]
    cumulative_counts = list(accumulate(row["count"] for row in histogram))
    lower, upper = (
        histogram[bisect_right(cumulative_counts, rank // 2)][column]
        for rank in (cumulative_counts[-1] - 1, cumulative_counts[-1])
    )
    return lower / 2 + upper / 2


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill a column's nulls with its median. An all-null column stays null."""
    return df.withColumn(column, F.coalesce(column, F.lit(median(df, column))))
