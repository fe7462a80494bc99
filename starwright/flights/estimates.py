"""Approximate metrics from bounded-size sketches, for cases where exact results would shuffle every fact row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import (
    AIRLINE,
    DEPARTURE,
    PASSENGER,
    PRICE,
    Location,
    open_warehouse,
    scan_tickets,
)
from starwright.functions.missing import is_missing
from starwright.functions.numbers import is_finite
from starwright.functions.totals import distinct_sketch
from starwright.operators.grouping import frequent_values
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import new_scratch_path
from starwright.sources.store import publish_tables

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_AIRLINE_MONTH_COLUMNS = {
    "nombre_aerolinea": AIRLINE["nombre_aerolinea"],
    "anio": DEPARTURE["anio"],
    "mes": DEPARTURE["mes"],
}


def estimate_price_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate each airline's price percentiles in a single pass, without sorting."""
    facts = open_warehouse(spark, location).facts(
        nombre_aerolinea=AIRLINE["nombre_aerolinea"], required=[AIRLINE]
    )
    quantiles = F.percentile_approx(
        PRICE, [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    by_airline = facts.filter(is_finite(F.col(PRICE))).groupBy("nombre_aerolinea")
    estimates = by_airline.agg(F.count("*").alias("tickets"), quantiles.alias("prices"))
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "prices")
    ).alias("pct", "price")
    return estimates.select("*", exploded_quantiles).select(
        "nombre_aerolinea", "pct", "tickets", "price"
    )


def build_monthly_passenger_sketches(warehouse: Warehouse) -> DataFrame:
    """Return the flight count and a mergeable ``sketch`` of passenger ids per airline and departure month."""
    facts = warehouse.facts(
        **_AIRLINE_MONTH_COLUMNS, passenger_id=PASSENGER["passenger_id"]
    ).dropna(subset=[*_AIRLINE_MONTH_COLUMNS, "passenger_id"])
    return facts.groupBy(*_AIRLINE_MONTH_COLUMNS).agg(
        F.count("*").alias("flights"), distinct_sketch("passenger_id").alias("sketch")
    )


def estimate_passengers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct passengers per airline by month, year (null month) and all time (null year)."""
    keys = list(_AIRLINE_MONTH_COLUMNS)
    by_period = sketches.groupingSets([keys, keys[:2], keys[:1]], *keys)
    passenger_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return by_period.agg(
        F.sum("flights").alias("flights"), passenger_estimate.alias("passengers")
    )


def estimate_distinct_passengers(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Write the monthly sketches, then use them to estimate distinct passengers per airline and period."""
    tables = {
        "passenger_sketches": build_monthly_passenger_sketches(
            open_warehouse(spark, location)
        )
    }
    store = publish_tables(spark, output or new_scratch_path(spark, "sketches"), tables)
    return estimate_passengers_by_period(store.read("passenger_sketches"))


def find_frequent_passengers(
    spark: SparkSession, folder: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the passenger ids, such as agency accounts, that hold at least ``min_share`` of the raw tickets."""
    tickets = scan_tickets(spark, folder).filter(~is_missing(F.col("passenger_id")))
    return frequent_values(tickets, "passenger_id", min_share).toDF(
        "passenger_id", "tickets", "total_tickets"
    )
