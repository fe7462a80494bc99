"""Handle missing values in flat files: nulls, blank strings and markers such as N/A."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import is_blank

# Missing-value markers written by spreadsheets and DataFrame libraries. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

Markers = Sequence[str | Column]


def is_missing_marker(cell: Column, markers: Markers = MISSING_MARKERS) -> Column:
    """Check whether the value exactly matches a missing-value marker."""
    return cell.isin([F.lit(marker) for marker in markers])


def is_missing(cell: Column, markers: Markers = MISSING_MARKERS) -> Column:
    """Check whether the value is null, blank or a missing-value marker. The result is never null."""
    return F.coalesce(is_missing_marker(cell, markers) | is_blank(cell), F.lit(True))


def is_present(cell: Column, markers: Markers = MISSING_MARKERS) -> Column:
    """Check whether the value is neither blank nor a missing-value marker. Return null for null input."""
    return ~(is_missing_marker(cell, markers) | is_blank(cell))


def nullify_missing_markers(
    df: DataFrame, columns: Sequence[str], markers: Markers = MISSING_MARKERS
) -> DataFrame:
    """Replace empty strings and markers with null in the given columns. Whitespace-only values are preserved."""
    literals = [F.lit(marker) for marker in ("", *markers)]
    column_exprs = {column: F.col(column) for column in columns}
    return df.withColumns(
        {
            column: F.when(~is_missing_marker(cell, literals), cell)
            for column, cell in column_exprs.items()
        }
    )
