"""Reports on how each distinct raw value is parsed, for validating the parsing rules before a load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.customers.cleaning import read_customers
from starwright.flights.cleaning import DATETIME_COLUMNS, PRICE_COLUMNS
from starwright.flights.schema import scan_tickets
from starwright.functions.missing import is_missing
from starwright.functions.numbers import parse_number, parse_number_strictly
from starwright.functions.text import strip, title_case
from starwright.operators.date_guessing import infer_timestamps
from starwright.operators.reshaping import column_value_counts
from starwright.sources.tables import read_table, repartition_small_input

_DOTTED_DATE = r"\d\.\d\d?\.\d"


def name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw customer name with its stripped, uppercase, lowercase and title-case forms."""
    names_df = column_value_counts(read_customers(spark, folder), ["nombre"]).drop(
        "column_name"
    )
    stripped = F.col("stripped")
    return names_df.withColumn("stripped", strip(F.col("raw_value"))).withColumns(
        {
            "is_blank": stripped == "",
            "upper_text": F.upper(stripped),
            "lower_text": F.lower(stripped),
            "title_text": title_case(stripped),
        }
    )


def amount_parse_report(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Parse each distinct raw price or spend value and classify it as valid, missing or malformed.

    With ``strict``, a malformed amount fails the query instead.
    """
    values_df = column_value_counts(
        scan_tickets(spark, folder), PRICE_COLUMNS
    ).unionByName(column_value_counts(read_customers(spark, folder), ["gasto_q"]))
    raw_value = F.col("raw_value")
    parsed_df = values_df.withColumn(
        "amount",
        parse_number_strictly(raw_value) if strict else parse_number(raw_value),
    )
    outcome = (
        F.when(F.isnotnull("amount"), "valid")
        .when(is_missing(raw_value), "missing")
        .otherwise("malformed")
    )
    return parsed_df.select(*values_df.columns, outcome.alias("outcome"), "amount")


def free_form_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct raw date in the tickets (month first) and customers (day first), inferring its format.

    ``utc_time`` is set only when the value includes a time zone.
    """
    values_df = column_value_counts(
        scan_tickets(spark, folder), DATETIME_COLUMNS
    ).unionByName(
        column_value_counts(read_customers(spark, folder), ["fecha_registro"])
    )
    return _parse_dates_with_status(
        values_df, "raw_value", day_first=F.col("column_name") == "fecha_registro"
    )


def date_parse_report(
    spark: SparkSession, folder: str, *, day_first: bool = False
) -> DataFrame:
    """Parse every value in ``raw_dates`` and report its timestamp and any ambiguity.

    Dot-separated dates prefer day-first order, the convention in locales that use them; others follow ``day_first``.
    A value is ambiguous if ``other_reading`` is set or ``weekday_agrees`` is false.
    """
    df = repartition_small_input(
        read_table(spark, folder, "raw_dates", ["cell_id", "date_text"]), "cell_id"
    )
    return _parse_dates_with_status(
        df,
        "date_text",
        day_first=F.lit(day_first) | F.col("date_text").rlike(_DOTTED_DATE),
    )


def _parse_dates_with_status(
    df: DataFrame, column: str, day_first: Column
) -> DataFrame:
    parsed_df = infer_timestamps(df, column, day_first)
    error_status = F.when(is_missing(F.col(column)), "missing").otherwise("unreadable")
    utc_time = F.col("local_time") - F.make_dt_interval(mins="utc_offset_minutes")
    return parsed_df.withColumns(
        {
            "utc_time": utc_time,
            "outcome": F.nvl2("local_time", F.lit("valid"), error_status),
        }
    )
