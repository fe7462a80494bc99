"""Parse raw tickets into typed rows. Cleaning does not filter or deduplicate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import (
    DELAY,
    DURATION,
    PRICE,
    TICKET_COLUMNS,
    read_tickets,
)
from starwright.functions.datetimes import parse_timestamp
from starwright.functions.missing import MISSING_MARKERS, is_present
from starwright.functions.numbers import (
    is_malformed_number,
    parse_number,
    nullify_int_overflow,
)
from starwright.functions.text import strip, title_case
from starwright.operators.medians import impute_median
from starwright.sources.tables import require_columns

PRICE_COLUMNS = ("ticket_price", PRICE)
DATETIME_COLUMNS = ("departure_datetime", "arrival_datetime", "booking_datetime")
BAG_COLUMNS = ("bags_total", "bags_checked")
NUMERIC_COLUMNS = (*PRICE_COLUMNS, *BAG_COLUMNS, DURATION, DELAY, "passenger_age")
TEXT_COLUMNS = tuple(
    name for name in TICKET_COLUMNS if name not in (*NUMERIC_COLUMNS, *DATETIME_COLUMNS)
)
CODE_COLUMNS = ("origin_airport", "destination_airport", "passenger_gender")

# Maps the full gender names used by some sellers to their codes.
GENDER_CODES = {"MASCULINO": "M", "FEMENINO": "F"}

# Defaults for missing values, so that the ticket still resolves to its dimension members.
DEFAULTS = {
    "airline_name": "Unknown",
    "passenger_gender": "Unknown",
    "passenger_nationality": "Unknown",
    "sales_channel": "Unknown",
    "seat": "Unknown",
    DURATION: 0.0,
    DELAY: 0.0,
}


def parse_columns(raw_df: DataFrame) -> DataFrame:
    """Cast and normalize the ticket columns; missing and unparseable values become null.

    Adds ``bad_price`` to distinguish malformed prices from missing ones. Other columns pass through.
    """
    require_columns(raw_df, TICKET_COLUMNS)
    missing_markers = [F.lit(marker) for marker in MISSING_MARKERS]
    columns = {name: F.col(name) for name in TICKET_COLUMNS}
    parsed_columns = {
        name: F.when(
            is_present(columns[name], missing_markers),
            _normalize_airline_name(name, columns[name]),
        )
        for name in TEXT_COLUMNS
    }
    parsed_columns |= {name: parse_number(columns[name]) for name in NUMERIC_COLUMNS}
    parsed_columns |= {
        name: parse_timestamp(columns[name]) for name in DATETIME_COLUMNS
    }
    parsed_columns["bad_price"] = has_bad_price()

    range_checked_columns = {
        name: nullify_int_overflow(columns[name]).cast("int") for name in BAG_COLUMNS
    }
    range_checked_columns["passenger_age"] = nullify_int_overflow(
        columns["passenger_age"]
    )
    return raw_df.withColumns(parsed_columns).withColumns(range_checked_columns)


def has_bad_price() -> Column:
    """Return a predicate that is true when either raw price column is malformed."""
    return is_malformed_number(F.col("ticket_price")) | is_malformed_number(
        F.col(PRICE)
    )


def _normalize_airline_name(column_name: str, column: Column) -> Column:
    if column_name in CODE_COLUMNS:
        code = F.upper(strip(column))
        return _normalize_gender(code) if column_name == "passenger_gender" else code
    return title_case(column) if column_name == "airline_name" else column


def _normalize_gender(gender: Column) -> Column:
    gender_map = F.create_map(
        *[F.lit(text) for pair in GENDER_CODES.items() for text in pair]
    )
    return F.coalesce(F.try_element_at(gender_map, gender), gender)


def fill_defaults(tickets_df: DataFrame) -> DataFrame:
    """Fill nulls in columns with a constant default. Age is excluded because it is imputed from other rows."""
    return tickets_df.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in DEFAULTS.items()}
    )


def clean_columns(raw_df: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps. They are stateless, so they also work on streaming DataFrames."""
    return fill_defaults(parse_columns(raw_df))


def impute_ages(tickets_df: DataFrame) -> DataFrame:
    """Impute missing ages with the exact median age across all tickets."""
    return impute_median(tickets_df, "passenger_age")


def clean(raw_df: DataFrame) -> DataFrame:
    """Apply all cleaning steps: cast types, normalize text, fill defaults and impute ages."""
    return impute_ages(clean_columns(raw_df))


def get_cleaned_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw tickets in ``folder`` and return a typed staging table with one row per ticket."""
    return clean(read_tickets(spark, folder))
