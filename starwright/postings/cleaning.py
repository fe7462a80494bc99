"""Cast job posting columns and standardize categories. Data quality issues are reported without dropping rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import parse_flag, parse_number
from starwright.functions.text import tidy
from starwright.operators.categories import (
    SYNONYM_COLUMNS,
    standardize_cells,
    standardize_columns,
)
from starwright.operators.joins import Lookup, fits_broadcast, look_up
from starwright.operators.profiles import missing_cells
from starwright.operators.reshaping import column_value_counts
from starwright.sources.csv_files import read_csv
from starwright.sources.scratch import checkpoint, staging_area
from starwright.sources.store import TableStore, publish_tables
from starwright.sources.tables import (
    read_table,
    require_columns,
    string_schema,
    repartition_small_input,
)

# The columns of a postings file, in file order.
POSTING_COLUMNS = (
    "job_id",
    "posting_year",
    "country",
    "city",
    "region",
    "company",
    "company_size",
    "industry",
    "job_title",
    "seniority",
    "salary",
    "ai_mentioned",
    "ai_skills",
    "ai_intensity",
    "automation_risk",
    "reskilling_required",
    "displacement_risk",
)
CATEGORY_COLUMNS = (
    "country",
    "city",
    "region",
    "company",
    "company_size",
    "industry",
    "job_title",
    "seniority",
    "displacement_risk",
)
NUMERIC_COLUMNS = ("salary", "ai_intensity", "automation_risk")
BOOLEAN_COLUMNS = ("ai_mentioned", "reskilling_required")
COLUMN_RENAMES = {"posting_year": "year"}

CLEANED_TABLE = "postings"


def scan_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw postings from the ``raw_jobs`` table in ``folder``."""
    return read_table(spark, folder, "raw_jobs", POSTING_COLUMNS)


def read_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manually maintained ``category_synonyms`` table in ``folder``."""
    return read_table(spark, folder, "category_synonyms", SYNONYM_COLUMNS)


def cast_columns(raw: DataFrame) -> DataFrame:
    """Normalize strings and parse the year, numeric and boolean columns. Invalid values become null."""
    require_columns(raw, POSTING_COLUMNS)
    year = F.col("posting_year")
    return (
        raw.withColumns({column: tidy(F.col(column)) for column in POSTING_COLUMNS})
        .withColumns(
            {
                column: parse_number(F.col(column))
                for column in ("posting_year", *NUMERIC_COLUMNS)
            }
            | {column: parse_flag(F.col(column)) for column in BOOLEAN_COLUMNS}
        )
        .withColumn(
            "posting_year",
            F.when(year.between(1, 9999) & (year == F.rint(year)), year.cast("int")),
        )
        .withColumnsRenamed(COLUMN_RENAMES)
    )


def clean(raw: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Cast the posting columns and standardize category values. Other columns pass through."""
    return standardize_columns(cast_columns(raw), CATEGORY_COLUMNS, synonyms)


def read_cleaned_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the postings in ``folder`` and apply :func:`clean`."""
    return clean(
        repartition_small_input(scan_postings(spark, folder)),
        read_synonyms(spark, folder),
    )


def repeated_ids(raw: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Return duplicate job ids with their distinct row counts before and after cleaning.

    One raw variant indicates exact duplicates. One clean variant means the rows differ only in formatting
    or spelling, and multiple clean variants indicate conflicting postings.
    """
    postings = raw.withColumn("tidy_id", tidy(F.col("job_id")))
    with staging_area(raw.sparkSession) as stage:
        # Duplicate ids are rare. Find them first to avoid cleaning and, if possible, shuffling the other postings.
        duplicate_ids = stage(
            postings.groupBy("tidy_id").count().filter("count > 1").drop("count")
        )
        if fits_broadcast(duplicate_ids):
            raw_variants = (
                postings.join(F.broadcast(duplicate_ids), "tidy_id")
                .groupBy("tidy_id", *POSTING_COLUMNS)
                .count()
            )
        else:
            distinct_postings = stage(
                postings.groupBy("tidy_id", *POSTING_COLUMNS).count()
            )
            raw_variants = look_up(
                distinct_postings,
                [Lookup(duplicate_ids, ["tidy_id"], "inner")],
                POSTING_COLUMNS,
            )
        cleaned_variants = clean(raw_variants, synonyms)
        variant_counts = cleaned_variants.groupBy(
            *cleaned_variants.drop("count").columns
        ).agg(F.sum("count").alias("row_count"), F.count("*").alias("raw_variants"))
        summary_df = variant_counts.groupBy("job_id").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("raw_variants").alias("raw_variants"),
            F.count("*").alias("clean_variants"),
        )
        return checkpoint(summary_df)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate job ids for the postings in ``folder``. See :func:`repeated_ids`."""
    return repeated_ids(scan_postings(spark, folder), read_synonyms(spark, folder))


def category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw value in the category columns with its count and standardized value."""
    return standardize_cells(
        column_value_counts(scan_postings(spark, folder), CATEGORY_COLUMNS),
        read_synonyms(spark, folder),
    )


def clean_posting_files(
    spark: SparkSession,
    files: str,
    synonyms: DataFrame,
    output: str,
    *,
    multiline: bool = True
) -> TableStore:
    """Clean CSV files with a header row and publish the result with duplicate id and missing value reports.

    ``multiline`` is enabled by default because postings often contain embedded newlines.
    """
    with staging_area(spark) as stage:
        raw = repartition_small_input(
            stage(
                read_csv(
                    spark, files, string_schema(POSTING_COLUMNS), multiline=multiline
                )
            )
        )
        reports = {
            "repeated_ids": repeated_ids(raw, synonyms),
            "missing_cells": missing_cells({CLEANED_TABLE: raw}),
        }
        return publish_tables(
            spark, output, {CLEANED_TABLE: clean(raw, synonyms), **reports}
        )
