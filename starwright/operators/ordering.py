"""Row numbers, running totals and ranks that never move a whole table or group into one task.

A window function sorts each group in a single task. These operators sort across the cluster
instead, which splits a large group into consecutive range partitions. Combining them takes only
one summary row per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import Lookup, look_up
from starwright.sources.scratch import checkpoint
from starwright.sources.tables import create_literal_df

PARTITION_COLUMN = "_slice"
POSITION_COLUMN = "_position"


def sliced(sorted_df: DataFrame) -> DataFrame:
    """Add each row's partition id (``PARTITION_COLUMN``) and index within it (``POSITION_COLUMN``), both from 0.

    Spark samples the range boundaries of a sort, so the result is checkpointed to keep them fixed.
    """
    # The lower 33 bits of this id are the row index within the partition.
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return checkpoint(
        sorted_df.withColumns(
            {PARTITION_COLUMN: F.spark_partition_id(), POSITION_COLUMN: position}
        )
    )


def count_partitions(df: DataFrame) -> int:
    """Return the number of partitions in the output of :func:`sliced`, at least 1."""
    return max(1, df.rdd.getNumPartitions())


def _aggregate_per_partition(df: DataFrame, aggregate: Column) -> list:
    """Collect one aggregate value per partition, in order, with None for empty partitions."""
    values_by_partition = dict(df.groupBy(PARTITION_COLUMN).agg(aggregate).collect())
    return [values_by_partition.get(index) for index in range(count_partitions(df))]


def _partition_prefix_sums(df: DataFrame, amount: Column) -> list[int]:
    """Return each partition's exclusive prefix sum of ``amount``, followed by the grand total."""
    return list(
        accumulate(
            (subtotal or 0 for subtotal in _aggregate_per_partition(df, F.sum(amount))),
            initial=0,
        )
    )


def number_rows(sorted_df: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Add consecutive row numbers, starting at ``after + 1``, to the result of an ``orderBy``."""
    df = sliced(sorted_df)
    offsets = _partition_prefix_sums(df, F.lit(1)) if count_partitions(df) > 1 else [0]
    return df.withColumn(
        name,
        F.col(POSITION_COLUMN) + F.get(F.lit(offsets), PARTITION_COLUMN) + (after + 1),
    ).drop(PARTITION_COLUMN, POSITION_COLUMN)


def number_stored_rows(staged: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Add consecutive row numbers, starting at ``after + 1``, to a staged table in file order, without sorting."""
    indexed = staged.select(
        "*",
        F.col("_metadata.file_name").alias(PARTITION_COLUMN),
        F.col("_metadata.row_index").alias(POSITION_COLUMN),
    )
    file_row_counts = sorted(indexed.groupBy(PARTITION_COLUMN).count().collect())
    start_numbers = accumulate(
        (row_count for _, row_count in file_row_counts), initial=after + 1
    )
    offsets = [
        {PARTITION_COLUMN: file, name: start}
        for (file, _), start in zip(file_row_counts, start_numbers)
    ]
    # Small enough to broadcast: there is one offset per task that wrote the table.
    offsets_df = F.broadcast(
        create_literal_df(
            staged.sparkSession, offsets, f"{PARTITION_COLUMN} string, {name} bigint"
        )
    )
    return (
        indexed.join(offsets_df, PARTITION_COLUMN)
        .withColumn(name, F.col(name) + F.col(POSITION_COLUMN))
        .drop(PARTITION_COLUMN, POSITION_COLUMN)
    )


def with_preceding_max(sorted_df: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add the maximum of a string column over all preceding rows to the result of an ``orderBy``."""
    df = sliced(sorted_df)
    prefix_maxima = list(
        accumulate(
            (value or "" for value in _aggregate_per_partition(df, F.max(text_column))),
            max,
            initial="",
        )
    )
    preceding_window = (
        Window.partitionBy(PARTITION_COLUMN)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = F.greatest(
        F.max(text_column).over(preceding_window),
        F.nullif(F.get(F.lit(prefix_maxima), PARTITION_COLUMN), F.lit("")),
    )
    return df.withColumn(name, preceding_max).drop(PARTITION_COLUMN, POSITION_COLUMN)


def with_running_counts(
    counts: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Add the sum of the ``count`` column over each group's preceding rows and over the whole group.

    The new columns are ``count_before`` and ``count_total``. ``order_by`` must be unique within a group.
    """
    df = sliced(counts.orderBy(*keys, order_by))
    # Hash partitioning could send several sorted partitions to one task; partitioning by id keeps them separate.
    num_partitions = count_partitions(df)
    if keys:
        # Struct comparison is null-safe, so this join treats a null key like any other group.
        df = df.withColumn("_group", F.struct(*keys))
        partition_keys = ["_group", PARTITION_COLUMN]
        df = df.repartitionById(num_partitions, PARTITION_COLUMN).join(
            _group_offsets(df).repartitionById(num_partitions, PARTITION_COLUMN),
            partition_keys,
        )
    else:
        prefix_sums = _partition_prefix_sums(df, F.col("count"))
        partition_keys = [PARTITION_COLUMN]
        offsets = {
            "_offset": F.get(F.lit(prefix_sums), PARTITION_COLUMN),
            "count_total": F.lit(prefix_sums[-1]).cast("bigint"),
        }
        df = df.repartitionById(num_partitions, PARTITION_COLUMN).withColumns(offsets)
    local_count_before = F.sum("count").over(
        Window.partitionBy(*partition_keys).orderBy(POSITION_COLUMN)
    ) - F.col("count")
    return df.withColumn("count_before", F.col("_offset") + local_count_before).drop(
        "_group", "_offset", PARTITION_COLUMN, POSITION_COLUMN
    )


def _group_offsets(df: DataFrame) -> DataFrame:
    """Return, per group and partition, the group's count in preceding partitions and its total count."""
    group_window = Window.partitionBy("_group")
    partition_counts = df.groupBy("_group", PARTITION_COLUMN).agg(
        F.sum("count").alias("count")
    )
    offset = F.sum("count").over(group_window.orderBy(PARTITION_COLUMN)) - F.col(
        "count"
    )
    return partition_counts.withColumns(
        {"_offset": offset, "count_total": F.sum("count").over(group_window)}
    ).drop("count")


def rank_descending(
    df: DataFrame,
    column: str,
    name: str,
    *,
    within: Sequence[str] = (),
    spread_by: Sequence[str],
) -> DataFrame:
    """Rank rows within each group by ``column``, descending. As with SQL ``RANK``, ties share a rank and leave gaps.

    ``column`` and the ``within`` columns must not be null. ``df`` is read more than once.
    """
    counts = with_running_counts(
        df.groupBy(*within, column).count(), within, F.desc(column)
    )
    ranks = counts.select(*within, column, (F.col("count_before") + 1).alias(name))
    return look_up(df, [Lookup(ranks, [*within, column])], spread_by)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return each group's first ``n`` rows, numbered from 1 in column ``name``.

    Spark applies the limit in every task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)
