"""Passenger dimension updates and metrics. A passenger's attributes can change between tickets.

Passenger ids can be heavily skewed: one agency account may hold a large share of all tickets, so
these jobs avoid shuffling all of a passenger's tickets into a single partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.cleaning import get_cleaned_tickets
from starwright.flights.schema import (
    DEPARTURE,
    DESTINATION,
    PASSENGER,
    PASSENGERS,
    PRICE,
    Location,
    open_warehouse,
)
from starwright.flights.screening import get_accepted_tickets
from starwright.operators.history import build_scd2_versions
from starwright.operators.joins import Lookup, look_up
from starwright.operators.ordering import rank_descending
from starwright.plans.members import assign_surrogate_keys, find_new_members
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import checkpoint, new_scratch_path, staging_area
from starwright.sources.store import publish_tables

_ATTRIBUTES = PASSENGERS.attributes


def extract_passenger_observations(tickets: DataFrame) -> DataFrame:
    """Map each cleaned ticket to the passenger dimension's columns, keeping ``received_at`` and ``row_id``."""
    dimension_exprs = [
        f"{source} AS {column}" for column, source in PASSENGER.sources.items()
    ]
    return tickets.selectExpr("received_at", "row_id", *dimension_exprs).dropna(
        subset="passenger_id"
    )


def upsert_latest_attributes(
    warehouse: Warehouse, observations: DataFrame
) -> Warehouse:
    """Upsert each passenger's latest observed attributes into the passenger dimension (SCD Type 1).

    Existing rows keep their surrogate keys. Readers see the old dimension until the new one is committed.
    """
    existing = warehouse.read(PASSENGERS)
    latest = observations.groupBy("passenger_id").agg(
        F.max(F.struct("received_at", "row_id", *_ATTRIBUTES)).alias("latest")
    )
    revision = warehouse.store.revise()
    with staging_area(warehouse.spark) as stage:
        latest = stage(latest)
        new_members = assign_surrogate_keys(
            find_new_members(latest, existing, PASSENGERS),
            PASSENGERS,
            warehouse.last_id(PASSENGERS),
        )
        existing_with_latest = look_up(
            existing, [Lookup(latest, ["passenger_id"])], [PASSENGERS.id]
        )
        updates = {
            column: F.nvl2("latest", f"latest.{column}", column)
            for column in _ATTRIBUTES
        }
        merged = existing_with_latest.unionByName(
            new_members, allowMissingColumns=True
        ).withColumns(updates)
        revision.replace(PASSENGERS.name, PASSENGERS.conform(merged))
    return Warehouse(warehouse.star, revision.commit(last_ids={}))


def upsert_passengers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the folder's accepted tickets into a copy of its passenger dimension and return each row with its outcome."""
    before = open_warehouse(spark, folder).copy(
        output or new_scratch_path(spark, "warehouse")
    )
    after = upsert_latest_attributes(
        before, extract_passenger_observations(get_accepted_tickets(spark, folder))
    )
    previous_attributes = before.read(PASSENGERS).select(
        PASSENGERS.id, F.struct(*_ATTRIBUTES).alias("earlier")
    )
    outcome = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == F.struct(*_ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return (
        after.read(PASSENGERS)
        .join(previous_attributes, PASSENGERS.id, "left")
        .withColumn("outcome", outcome)
        .drop("earlier")
    )


def build_passenger_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each passenger's attributes, ordered by when accepted tickets were received."""
    with staging_area(spark) as stage:
        observations = stage(
            extract_passenger_observations(get_accepted_tickets(spark, folder))
        )
        versions = build_scd2_versions(
            observations, "passenger_id", _ATTRIBUTES, "received_at", "row_id"
        )
    tables = {"passenger_versions": versions.withColumnRenamed("sightings", "tickets")}
    return publish_tables(
        spark, output or new_scratch_path(spark, "history"), tables
    ).read("passenger_versions")


def find_passenger_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return passengers with conflicting gender, age or nationality across tickets, with distinct value counts."""
    variants = (
        extract_passenger_observations(get_cleaned_tickets(spark, folder))
        .groupBy("passenger_id", *_ATTRIBUTES)
        .count()
    )
    # Wrap each value in a struct so that count_distinct includes nulls.
    columns_by_alias = {
        "genders": "genero",
        "ages": "edad",
        "nationalities": "nacionalidad",
    }
    conflicts = variants.groupBy("passenger_id").agg(
        F.sum("count").alias("tickets"),
        F.count("*").alias("variants"),
        *[
            F.count_distinct(F.struct(column)).alias(alias)
            for alias, column in columns_by_alias.items()
        ],
        F.max("count").alias("top_tickets"),
    )
    return conflicts.filter("variants > 1")


def compute_passenger_value(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each passenger's flight count, spend, first and last departure and favourite destination, ranked by spend."""
    facts = open_warehouse(spark, location).facts(
        destination=DESTINATION["airport_code"],
        departed=DEPARTURE["fecha"],
        passenger_id=PASSENGER["passenger_id"],
    )
    per_destination = (
        facts.dropna(subset="passenger_id")
        .groupBy("passenger_id", "destination")
        .agg(
            F.count("*").alias("flights"),
            F.sum(PRICE).alias("revenue"),
            F.min("departed").alias("first_flight"),
            F.max("departed").alias("last_flight"),
        )
    )
    destination_sort_key = F.when(
        F.isnotnull("destination"), F.struct(F.negative("flights"), "destination")
    )
    passengers = per_destination.groupBy("passenger_id").agg(
        F.sum("flights").alias("flights"),
        F.zeroifnull(F.sum("revenue")).alias("revenue"),
        F.min("first_flight").alias("first_flight"),
        F.max("last_flight").alias("last_flight"),
        F.min(destination_sort_key)["destination"].alias("favourite_destination"),
    )
    passengers = checkpoint(passengers.withColumn("spend", F.round("revenue", 2)))
    return rank_descending(
        passengers, "spend", "revenue_rank", spread_by=["passenger_id"]
    ).drop("spend")
