"""Data quality audits for ticket cleaning: changed values, implausible records and ambiguous dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.cleaning import (
    DATETIME_COLUMNS,
    DEFAULTS,
    TEXT_COLUMNS,
    parse_columns,
)
from starwright.flights.schema import TICKET_COLUMNS, read_tickets
from starwright.functions.datetimes import format_iso_timestamp, parse_timestamp
from starwright.functions.missing import MISSING_MARKERS, is_missing
from starwright.operators.reshaping import unpivot_columns

# SQL predicates that flag parseable but impossible values. Evaluated before defaults are applied.
PLAUSIBILITY_RULES = {
    "arrives_before_departure": "arrival_datetime < departure_datetime",
    "booked_after_departure": "booking_datetime > departure_datetime",
    "received_before_departure": "received_at < departure_datetime",
    "returns_to_origin": "origin_airport = destination_airport",
    "more_bags_checked_than_carried": "bags_checked > bags_total",
    "impossible_age": "passenger_age NOT BETWEEN 0 AND 120",
    "price_not_positive": "ticket_price_usd_est <= 0",
    "negative_duration": "duration_min < 0",
}


def audit_cleaning_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each ticket column that were missing, unparseable, defaulted, rewritten or left null."""
    raw_df = read_tickets(spark, folder)
    tickets_df = parse_columns(
        raw_df.selectExpr(
            "*", *[f"{column} AS raw_{column}" for column in TICKET_COLUMNS]
        )
    )
    markers = [F.lit(marker) for marker in MISSING_MARKERS]

    column_stats = []
    for column in TICKET_COLUMNS:
        null_count = F.expr(f"count_if({column} IS NULL)")
        is_text = column in TEXT_COLUMNS
        column_stats.append(
            F.struct(
                F.expr(f"'{column}' AS column_name"),
                F.expr(f"{column in DEFAULTS} AS has_default"),
                null_count.alias("unread"),
                (
                    null_count
                    if is_text
                    else F.count_if(is_missing(F.col(f"raw_{column}"), markers))
                ).alias("missing"),
                F.expr(
                    f"count_if({column} != raw_{column})" if is_text else "0L"
                ).alias("rewritten"),
            )
        )
    # Missing ages are imputed with the median, which requires at least one non-null age.
    totals_df = tickets_df.agg(
        F.array(*column_stats).alias("counts"),
        F.expr("count(passenger_age) > 0 AS any_age"),
    )
    return totals_df.select("any_age", F.inline("counts")).selectExpr(
        "column_name",
        "missing",
        "unread - missing AS unreadable",
        "IF(has_default OR (column_name = 'passenger_age' AND any_age), unread, 0) AS defaulted",
        "rewritten",
        "unread - defaulted AS nulls_after",
    )


def count_implausible_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Count testable tickets and violations per batch and plausibility rule.

    Implausible tickets load without errors, so a rise in violations is the only sign that a seller's export has changed.
    """
    tickets_df = parse_columns(read_tickets(spark, folder))
    rule_results_df = tickets_df.selectExpr(
        "batch_no",
        *[f"{predicate} AS {rule}" for rule, predicate in PLAUSIBILITY_RULES.items()],
    )
    return (
        rule_results_df.unpivot("batch_no", list(PLAUSIBILITY_RULES), "rule", "broken")
        .groupBy("batch_no", "rule")
        .agg(
            F.count("broken").alias("tested"), F.count_if("broken").alias("violations")
        )
    )


def _parse_both_date_orders(column: str) -> dict[str, Column]:
    return {
        "month_first": parse_timestamp(F.col(column)),
        "day_first": parse_timestamp(F.col(column), day_first=True),
    }


def compare_date_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every ticket date as both month-first and day-first, and add the month-first result as an ISO string."""
    dates_df = unpivot_columns(
        read_tickets(spark, folder), DATETIME_COLUMNS, keep=["row_id"]
    )
    parsed_df = dates_df.withColumns(_parse_both_date_orders("raw_value"))
    return parsed_df.withColumn(
        "iso_text", format_iso_timestamp(F.col("month_first"))
    ).drop("raw_value")


def find_swapped_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Find departures with an ambiguous day/month order and pick the most likely timestamp.

    Tickets are received after the flight, so this is the latest candidate at or before ``received_at``.
    """
    candidates = _parse_both_date_orders("departure_datetime")
    valid_candidates = [
        F.when(F.col(column) <= F.col("received_at"), F.col(column))
        for column in candidates
    ]
    return (
        read_tickets(spark, folder)
        .withColumns(candidates)
        .filter("month_first != day_first")
        .select(
            "row_id",
            *candidates,
            F.greatest(*valid_candidates).alias("likely_departure"),
        )
        .withColumn("swapped", F.equal_null("likely_departure", "day_first"))
    )
