"""Individual load steps, for previewing what a batch would write to the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.cleaning import clean_columns, impute_ages
from starwright.flights.schema import (
    AIRLINES,
    AIRPORTS,
    CABINS,
    CHANNELS,
    FLIGHT_STAR,
    FOREIGN_KEYS,
    KEY_SOURCE_COLUMNS,
    PASSENGERS,
    TIMES,
    open_warehouse,
    read_tickets,
    scan_tickets,
)
from starwright.flights.screening import select_accepted, validate_tickets
from starwright.functions.missing import is_missing
from starwright.plans.members import (
    assign_surrogate_keys,
    build_dimension_rows,
    match_members,
    extract_members,
    find_new_members,
)
from starwright.plans.star import Dimension


def build_dimension(raw_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension from the tickets that pass validation, as in an initial load."""
    validated_df = validate_tickets(raw_df)
    if dimension is PASSENGERS:
        validated_df = impute_ages(validated_df)
    return build_dimension_rows(
        extract_members(select_accepted(validated_df), FLIGHT_STAR, dimension),
        dimension,
    )


def build_airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the airport dimension from the distinct codes across origins and destinations."""
    return build_dimension(read_tickets(spark, folder), AIRPORTS)


def build_airline_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the airline dimension, using the most frequent name for each airline code."""
    return build_dimension(read_tickets(spark, folder), AIRLINES)


def build_passenger_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the passenger dimension, using each passenger's most frequent (gender, age, nationality) combination."""
    return build_dimension(read_tickets(spark, folder), PASSENGERS)


def build_channel_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the channel dimension from the distinct pairs of sales channel and payment method."""
    return build_dimension(read_tickets(spark, folder), CHANNELS)


def build_cabin_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cabin dimension from the distinct combinations of cabin class, aircraft and seat."""
    return build_dimension(read_tickets(spark, folder), CABINS)


def build_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension (one-second grain, with calendar attributes) from departure, arrival and booking times."""
    return build_dimension(read_tickets(spark, folder), TIMES)


def lookup_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each ticket's nine foreign keys in the dimensions stored in ``folder``; unmatched keys are null."""
    tickets_df = clean_columns(read_tickets(spark, folder)).select(
        "row_id", *KEY_SOURCE_COLUMNS
    )
    return match_members(
        tickets_df,
        open_warehouse(spark, folder),
        "row_id",
        columns=["row_id", *FOREIGN_KEYS],
    )


def assign_new_passenger_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to incoming passengers not yet in the dimension, continuing the existing sequence."""
    warehouse = open_warehouse(spark, folder)
    passenger_ids_df = (
        scan_tickets(spark, folder)
        .select("passenger_id")
        .filter(~is_missing(F.col("passenger_id")))
        .distinct()
    )
    new_passengers_df = find_new_members(
        passenger_ids_df, warehouse.read(PASSENGERS), PASSENGERS
    )
    return assign_surrogate_keys(
        new_passengers_df, PASSENGERS, warehouse.last_id(PASSENGERS)
    )
