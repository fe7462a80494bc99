"""Type 2 slowly changing dimensions (SCD2): effective-dated versions of changing attributes."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.ordering import (
    POSITION_COLUMN,
    PARTITION_COLUMN,
    count_partitions,
    sliced,
)

# Target rows per partition. A task buffers its partition in several sorts and aggregations at once.
SLICE_ROWS = 200_000


def build_scd2_versions(
    observations: DataFrame,
    key: str,
    attributes: Sequence[str],
    observed_at: str,
    tiebreaker: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return one row per run of a key's consecutive observations with equal attributes (null-safe).

    Adds ``version_no`` (from 1), ``valid_from``, ``valid_to`` (the next version's start, null for
    the latest) and ``sightings`` (the observation count). Runs are found within sorted partitions and
    merged across partition boundaries, so even a heavily skewed key is spread over many tasks.

    Partitions are capped at roughly ``slice_rows`` rows for any input size. ``observations`` is read more than once.
    """
    states = observations.select(
        key, observed_at, tiebreaker, F.struct(*attributes).alias("state")
    )
    states = sliced(
        _range_partition_and_sort(states, [key, observed_at, tiebreaker], slice_rows)
    )
    num_partitions = count_partitions(states)
    runs = _find_partition_runs(
        states.repartitionById(num_partitions, PARTITION_COLUMN), key, observed_at
    )
    versioned_runs = runs.join(
        _compute_partition_boundaries(runs, key).repartitionById(
            num_partitions, PARTITION_COLUMN
        ),
        [key, PARTITION_COLUMN],
    ).withColumns(
        {
            "version_no": F.col("versions_before") + F.col("run"),
            "valid_to": F.coalesce("valid_to", "next_slice_from"),
        }
    )
    versions = versioned_runs.groupBy(key, "version_no", "state").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", PARTITION_COLUMN).alias("valid_to"),
        F.sum("sightings").alias("sightings"),
    )
    return versions.select(
        key, "version_no", "state.*", "valid_from", "valid_to", "sightings"
    )


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[str], slice_rows: int
) -> DataFrame:
    num_partitions = ceil(rows.count() / slice_rows)
    if num_partitions <= 1:
        return rows.orderBy(*order_by)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(
        max(num_partitions, parallelism), *order_by
    ).sortWithinPartitions(*order_by)


def _find_partition_runs(states: DataFrame, key: str, observed_at: str) -> DataFrame:
    partition_window = Window.partitionBy(key, PARTITION_COLUMN)
    ordered_window = partition_window.orderBy(POSITION_COLUMN)
    return (
        states.withColumn(
            "changed", ~F.equal_null("state", F.lag("state").over(ordered_window))
        )
        .withColumn("run", F.count_if("changed").over(ordered_window))
        .groupBy(key, PARTITION_COLUMN, "run", "state")
        .agg(F.min(observed_at).alias("valid_from"), F.count("*").alias("sightings"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(partition_window.orderBy("run"))
        )
    )


def _compute_partition_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Return, per key and partition, the version count before its first run and the next partition's start time."""
    summaries = runs.groupBy(key, PARTITION_COLUMN).agg(
        F.max("run").alias("runs"),
        F.min_by("state", "run").alias("opening"),
        F.max_by("state", "run").alias("closing"),
        F.min("valid_from").alias("valid_from"),
    )
    key_window = Window.partitionBy(key).orderBy(PARTITION_COLUMN)
    continues_previous_run = F.equal_null(
        "opening", F.lag("closing").over(key_window)
    ).cast("int")
    return summaries.withColumn(
        "started", F.col("runs") - continues_previous_run
    ).select(
        key,
        PARTITION_COLUMN,
        (F.sum("started").over(key_window) - F.col("runs")).alias("versions_before"),
        F.lead("valid_from").over(key_window).alias("next_slice_from"),
    )
