"""Two-phase counts, sums and means, so rows can be pre-aggregated before a join or merged later.

:func:`compute_partial_totals` produces additive partial aggregates. These can be joined, stored and rolled up
with :func:`merge_partial_totals`, then finalized with :func:`row_count`, :func:`total` and :func:`mean`.
Catalyst prunes any partial aggregates that a query does not use.
"""

from collections.abc import Iterable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ROW_COUNT_COLUMN = "part_rows"


def _partial_agg_expressions(measures: Iterable[str]) -> dict[str, str]:
    agg_exprs = {ROW_COUNT_COLUMN: "count(1)"}
    for measure in measures:
        agg_exprs[f"part_sum_{measure}"] = f"sum({measure})"
        agg_exprs[f"part_count_{measure}"] = f"count({measure})"
    return agg_exprs


def compute_partial_totals(measures: Iterable[str]) -> list[Column]:
    """Return aggregate expressions for the input row count and each measure's sum and non-null count."""
    return [
        F.expr(f"{agg_expr} AS {name}")
        for name, agg_expr in _partial_agg_expressions(measures).items()
    ]


def merge_partial_totals(measures: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that roll up partial totals to a coarser grain."""
    return [
        F.expr(f"sum({name}) AS {name}") for name in _partial_agg_expressions(measures)
    ]


def row_count(where: Column | None = None) -> Column:
    """Sum the row counts of the partial totals that match the condition. Return 0 if none match."""
    return F.coalesce(
        F.sum(
            ROW_COUNT_COLUMN
            if where is None
            else F.when(where, F.col(ROW_COUNT_COLUMN))
        ),
        F.lit(0),
    )


def total(measure: str) -> Column:
    """Return the sum of a measure, or null if it has no values."""
    return F.sum(f"part_sum_{measure}")


def mean(measure: str) -> Column:
    """Return the mean of a measure's non-null values, or null if there are none."""
    return F.try_divide(total(measure), F.sum(f"part_count_{measure}"))


def share_of_group(measure: str, *group_columns: str) -> Column:
    """Return each row's fraction of its group total, or null if the total is 0. Intended for aggregated tables."""
    return F.try_divide(
        measure, F.sum(measure).over(Window.partitionBy(*group_columns))
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch of at most 16 KiB, with about 1% error."""
    # Hash the values first because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), 14)


def checksum(*columns: str) -> Column:
    """Compute an order-independent checksum that changes when a row is added, removed or modified."""
    return F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(28, 0)"))
