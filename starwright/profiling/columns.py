"""Column profiles of the ticket, customer and job-posting files."""

from pyspark.sql import DataFrame, SparkSession

from starwright.customers.cleaning import read_customers
from starwright.flights.schema import scan_tickets
from starwright.operators.profiles import (
    Tables,
    profile_cardinality,
    infer_column_types,
    missing_cells,
)
from starwright.postings.cleaning import scan_postings
from starwright.sources.tables import repartition_small_input


def read_raw_tables(spark: SparkSession, folder: str) -> Tables:
    """Return the three raw tables in ``folder``, keyed by table name."""
    readers = {
        "raw_flights": scan_tickets,
        "raw_customers": read_customers,
        "raw_jobs": scan_postings,
    }
    return {name: reader(spark, folder) for name, reader in readers.items()}


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls, blanks and missing-value markers in each raw column."""
    return missing_cells(read_raw_tables(spark, folder))


def type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the inferred type of each raw column and the values that rule out a narrower type."""
    return infer_column_types(
        {
            name: repartition_small_input(df)
            for name, df in read_raw_tables(spark, folder).items()
        }
    )


def cardinality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each raw column's approximate distinct count and longest value, to help choose and size dimensions."""
    return profile_cardinality(read_raw_tables(spark, folder))
