"""Deduplicate and normalize customer records, and report the reason for every dropped row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.datetimes import parse_timestamp
from starwright.functions.missing import nullify_missing_markers
from starwright.functions.numbers import parse_number, round_money
from starwright.functions.text import strip, title_case
from starwright.operators.reshaping import union_all
from starwright.sources.csv_files import read_csv
from starwright.sources.scratch import new_scratch_path, staging_area
from starwright.sources.store import TableStore, publish_tables
from starwright.sources.tables import (
    create_literal_df,
    read_table,
    require_columns,
    string_schema,
)

# The columns of a customer file, in file order: id, name, gender, spend, city, registration date, category.
CUSTOMER_COLUMNS = (
    "id_cliente",
    "nombre",
    "genero",
    "gasto_q",
    "ciudad",
    "fecha_registro",
    "categoria",
)

# Required columns and their drop reasons. A dropped row is reported under its first missing column.
REQUIRED_COLUMN_REASONS = {
    "id_cliente": "missing_id",
    "nombre": "missing_name",
    "genero": "missing_gender",
}
UNKNOWN_CITY = "Desconocido"

CLEANED_TABLE = "customers"
DROPPED_TABLE = "dropped_customers"


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``raw_customers`` table from ``folder``."""
    return read_table(spark, folder, "raw_customers", CUSTOMER_COLUMNS)


def _select_customer_columns(raw_df: DataFrame) -> DataFrame:
    require_columns(raw_df, CUSTOMER_COLUMNS)
    return nullify_missing_markers(raw_df.select(*CUSTOMER_COLUMNS), CUSTOMER_COLUMNS)


def clean(raw_df: DataFrame) -> DataFrame:
    """Drop exact duplicates and incomplete rows, then cast types, fill defaults and normalize case.

    Deduplication runs before case normalization, so rows that differ only in case are both kept. Dates are
    parsed day-first, and missing or unparseable spend defaults to 0.
    """
    complete_df = (
        _select_customer_columns(raw_df)
        .distinct()
        .dropna(subset=list(REQUIRED_COLUMN_REASONS))
    )
    return complete_df.fillna(UNKNOWN_CITY, "ciudad").withColumns(
        {
            "nombre": title_case(strip(F.col("nombre"))),
            "genero": F.lower(strip(F.col("genero"))),
            "gasto_q": round_money(F.zeroifnull(parse_number(F.col("gasto_q")))),
            "ciudad": title_case(strip(F.col("ciudad"))),
            "fecha_registro": parse_timestamp(
                F.col("fecha_registro"), day_first=True
            ).cast("date"),
            "categoria": F.lower(strip(F.col("categoria"))),
        }
    )


def get_cleaned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the customer records in ``folder`` and apply :func:`clean`."""
    return clean(read_customers(spark, folder))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by id. Sorts on all columns because a DataFrame has no inherent row order."""
    return df.orderBy(*[F.asc_nulls_last(column) for column in df.columns]).limit(n)


def preview_cleaned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the customer records in ``folder`` and return a preview."""
    return preview(get_cleaned_customers(spark, folder))


def clean_customer_files(
    spark: SparkSession, files: str, output: str, *, multiline: bool = False
) -> TableStore:
    """Clean CSV files with a header row, and write the result plus five-row previews before and after cleaning."""
    raw_df = read_csv(
        spark, files, string_schema(CUSTOMER_COLUMNS), multiline=multiline
    )
    revision = TableStore.open(spark, output).revise()
    revision.replace(CLEANED_TABLE, clean(raw_df))
    revision.replace_all(
        {
            "preview_before": preview(raw_df),
            "preview_after": preview(revision.read(CLEANED_TABLE)),
        }
    )
    return revision.commit()


def classify_row_outcomes(raw_df: DataFrame) -> DataFrame:
    """Label each distinct row with its cleaning ``outcome`` and ``row_count``.

    A duplicated row appears twice: once for the first occurrence and once for all its duplicates.
    """
    counts_df = _select_customer_columns(raw_df).groupBy(*CUSTOMER_COLUMNS).count()
    outcome = F.coalesce(
        *[
            F.when(F.isnull(column), reason)
            for column, reason in REQUIRED_COLUMN_REASONS.items()
        ],
        F.lit("kept")
    )
    outcome_counts = F.stack(
        F.lit(2),
        outcome,
        F.lit(1).cast("bigint"),
        F.lit("duplicate"),
        F.col("count") - 1,
    )
    return counts_df.select(
        *CUSTOMER_COLUMNS, outcome_counts.alias("outcome", "row_count")
    ).filter("row_count > 0")


def write_drop_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the dropped rows with their drop reasons, and return the row count per outcome."""
    zero_counts = [
        {"outcome": outcome, "row_count": 0}
        for outcome in ("duplicate", *REQUIRED_COLUMN_REASONS.values(), "kept")
    ]
    with staging_area(spark) as stage:
        outcomes_df = stage(classify_row_outcomes(read_customers(spark, folder)))
        counts_df = union_all(
            [
                outcomes_df,
                create_literal_df(
                    spark, zero_counts, "outcome string, row_count bigint"
                ),
            ]
        )
        tables = {
            DROPPED_TABLE: outcomes_df.filter("outcome != 'kept'"),
            "drop_report": counts_df.groupBy("outcome").agg(
                F.sum("row_count").alias("row_count")
            ),
        }
        return publish_tables(
            spark, output or new_scratch_path(spark, "customers"), tables
        ).read("drop_report")
