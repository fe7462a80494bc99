"""Union and unpivot helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``column_name`` and ``raw_value`` rows in a single scan."""
    return df.unpivot(list(keep), list(columns), "column_name", "raw_value")


def column_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values, with their occurrence counts in ``cells``."""
    unpivoted = unpivot_columns(df, columns).dropna(subset="raw_value")
    return (
        unpivoted.groupBy("column_name", "raw_value")
        .count()
        .withColumnRenamed("count", "cells")
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a grand total exists even for empty input."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select()])
