"""Airport and route network metrics. Dimension rows that share an airport code count as one airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import (
    AIRLINE,
    AIRPORTS,
    DELAY,
    DESTINATION,
    ORIGIN,
    PRICE,
    Location,
    open_warehouse,
    was_flown,
)
from starwright.functions.numbers import is_finite
from starwright.functions.totals import mean, merge_partial_totals, row_count, total
from starwright.operators.graphs import shortest_path_lengths, page_rank
from starwright.operators.medians import group_medians
from starwright.operators.reshaping import with_null_row
from starwright.sources.scratch import checkpoint

_ROUTE = {"origin": ORIGIN["airport_code"], "destination": DESTINATION["airport_code"]}


def airport_traffic(spark: SparkSession, location: Location) -> DataFrame:
    """Return outbound and inbound ticket counts, destinations served, inbound revenue and mean outbound delay per airport.

    Airports with no traffic are included.
    """
    warehouse = open_warehouse(spark, location)
    routes = checkpoint(
        warehouse.totals(**_ROUTE)
        .groupBy(*_ROUTE)
        .agg(*merge_partial_totals([PRICE, DELAY]))
    )
    outbound = routes.groupBy(F.col("origin").alias("airport_code")).agg(
        row_count().alias("departures"),
        F.count("destination").alias("destinations"),
        mean(DELAY).alias("outbound_avg_delay"),
    )
    inbound = routes.groupBy(F.col("destination").alias("airport_code")).agg(
        row_count().alias("arrivals"), total(PRICE).alias("inbound_revenue")
    )
    airports = warehouse.read(AIRPORTS).select("airport_code").dropna().distinct()
    count_columns = ["departures", "arrivals", "destinations"]
    traffic = (
        airports.join(outbound, "airport_code", "left")
        .join(inbound, "airport_code", "left")
        .fillna(0, count_columns)
    )
    return traffic.select(
        "airport_code", *count_columns, "inbound_revenue", "outbound_avg_delay"
    )


def route_median_fares(spark: SparkSession, location: Location) -> DataFrame:
    """Return the exact median price per directed route, plus the overall median in a row with a null route."""
    priced_facts = (
        open_warehouse(spark, location).facts(**_ROUTE).filter(is_finite(F.col(PRICE)))
    )
    has_route = F.isnotnull("origin") & F.isnotnull("destination")
    overall_key = F.lit(None)
    group_keys = F.when(has_route, F.array(F.struct(*_ROUTE), overall_key)).otherwise(
        F.array(overall_key)
    )
    medians = group_medians(
        priced_facts.select(F.inline(group_keys), PRICE), list(_ROUTE), PRICE
    )
    return (
        with_null_row(medians)
        .groupBy(*_ROUTE)
        .agg(
            F.zeroifnull(F.max("count")).alias("tickets"),
            F.max("median").alias("median_price"),
        )
    )


def compute_min_route_legs(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the minimum number of legs between each airline's connected airports, using only flown flights."""
    labels = {"nombre_aerolinea": AIRLINE["nombre_aerolinea"], **_ROUTE}
    legs = (
        open_warehouse(spark, location)
        .totals(where=was_flown(), **labels)
        .select(*labels)
        .dropna()
    )
    return shortest_path_lengths(
        legs.toDF("airline", "source", "target"), within=["airline"]
    ).toDF(*labels, "legs")


def compute_airport_pagerank(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each airport's PageRank centrality, with routes weighted by ticket count."""
    totals = (
        open_warehouse(spark, location).totals(**_ROUTE).dropna(subset=list(_ROUTE))
    )
    routes = totals.groupBy(*_ROUTE).agg(row_count()).toDF("source", "target", "weight")
    return page_rank(routes).toDF("airport_code", "score")
