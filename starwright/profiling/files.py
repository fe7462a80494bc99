"""Schema inference for CSV files that have no declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.missing import MISSING_MARKERS, nullify_missing_markers
from starwright.operators.profiles import with_inferred_types
from starwright.sources.csv_files import STRICT_READ_OPTIONS


def scan_csv(
    spark: SparkSession,
    path: str,
    markers: Sequence[str] = MISSING_MARKERS,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers, converting missing-value markers to null and inferring the narrowest column types.

    Unlike Spark's ``inferSchema``, this handles decimal commas, mixed date formats and multiple missing-value markers.
    """
    raw_df = spark.read.options(**STRICT_READ_OPTIONS, multiLine=multiline).csv(path)
    # Use positional names, since headers can contain dots and other characters that Spark parses as syntax.
    renamed_df = raw_df.toDF(
        *[f"column_{position}" for position in range(len(raw_df.columns))]
    )
    return with_inferred_types(
        nullify_missing_markers(renamed_df, renamed_df.columns, markers)
    ).toDF(*raw_df.columns)
