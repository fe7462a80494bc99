"""Standard reports for the flight warehouse.

A "flight" is one fact row, that is, one ticket. Cancelled flights are included unless a report says otherwise.
Every report defines a total ordering, so ties are broken deterministically.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_in_parallel
from starwright.flights.listings import time_listing, write_fact_listing
from starwright.flights.schema import (
    AIRLINE,
    DESTINATION,
    FACTS,
    ORIGIN,
    PASSENGER,
    PRICE,
    Location,
    open_warehouse,
    was_flown,
)
from starwright.functions.text import title_case
from starwright.functions.totals import mean, row_count, total
from starwright.operators.ordering import number_rows, top_per_group
from starwright.operators.reshaping import union_all
from starwright.plans.integrity import row_counts
from starwright.sources.scratch import new_scratch_path
from starwright.sources.store import TableStore


def _revenue_sort_order(column: str) -> Column:
    """Return a descending sort key, rounded to cents so that floating-point summation order can't reorder rows."""
    return F.round(column, 2).desc_nulls_last()


def table_row_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Return the row counts of all seven tables, largest first."""
    counts = row_counts(open_warehouse(spark, location))
    formatted = counts.select(
        title_case(F.col("table_name")).alias("tabla"),
        F.col("row_count").alias("total_registros"),
    )
    return formatted.orderBy(F.desc("total_registros"), "tabla")


def fact_count(spark: SparkSession, location: Location) -> DataFrame:
    """Count the rows in the fact table."""
    return (
        open_warehouse(spark, location)
        .read(FACTS)
        .agg(F.count("*").alias("total_registros_cargados"))
    )


def flights_by_status(spark: SparkSession, location: Location) -> DataFrame:
    """Count flights per stored status value, without normalizing it, most frequent first."""
    facts = open_warehouse(spark, location).read(FACTS)
    counts = facts.groupBy("status").count().toDF("estado_vuelo", "numero_de_vuelos")
    return counts.orderBy(F.desc("numero_de_vuelos"), "estado_vuelo")


def top_destinations(spark: SparkSession, location: Location, n: int = 5) -> DataFrame:
    """Return the top ``n`` destinations by flight count."""
    totals = open_warehouse(spark, location).totals(
        aeropuerto_destino=DESTINATION["airport_code"], required=[DESTINATION]
    )
    counts = totals.groupBy("aeropuerto_destino").agg(
        row_count().alias("cantidad_vuelos")
    )
    return counts.orderBy(F.desc("cantidad_vuelos"), "aeropuerto_destino").limit(n)


def flights_by_gender(spark: SparkSession, location: Location) -> DataFrame:
    """Count flights (not distinct passengers) per passenger gender."""
    totals = open_warehouse(spark, location).totals(
        genero=PASSENGER["genero"], required=[PASSENGER]
    )
    return (
        totals.groupBy("genero")
        .agg(row_count().alias("total_vuelos"))
        .orderBy(F.desc("total_vuelos"), "genero")
    )


def airline_revenue(spark: SparkSession, location: Location) -> DataFrame:
    """Return the total and mean ticket price in USD per airline name, highest total first."""
    totals = open_warehouse(spark, location).totals(
        nombre_aerolinea=AIRLINE["nombre_aerolinea"], required=[AIRLINE]
    )
    revenue = totals.groupBy("nombre_aerolinea").agg(
        total(PRICE).alias("ingresos_totales_usd"),
        mean(PRICE).alias("precio_promedio_boleto_usd"),
    )
    return revenue.orderBy(
        _revenue_sort_order("ingresos_totales_usd"), "nombre_aerolinea"
    )


def route_revenue(spark: SparkSession, location: Location) -> DataFrame:
    """Return revenue and flight count per airline name and directed route, excluding cancelled flights."""
    totals = open_warehouse(spark, location).totals(
        where=was_flown(),
        nombre_aerolinea=AIRLINE["nombre_aerolinea"],
        origen=ORIGIN["airport_code"],
        destino=DESTINATION["airport_code"],
        required=[AIRLINE, ORIGIN, DESTINATION],
    )
    return totals.groupBy("nombre_aerolinea", "origen", "destino").agg(
        total(PRICE).alias("ingresos_ruta_usd"), row_count().alias("total_vuelos")
    )


def top_routes_per_airline(
    spark: SparkSession, location: Location, n: int = 3
) -> DataFrame:
    """Return each airline's top ``n`` routes by revenue, excluding cancelled flights."""
    sort_order = [_revenue_sort_order("ingresos_ruta_usd"), "origen", "destino"]
    top_routes = top_per_group(
        route_revenue(spark, location),
        ["nombre_aerolinea"],
        sort_order,
        n,
        "ranking_interno",
    )
    return top_routes.orderBy("nombre_aerolinea", "ranking_interno")


# For each report, maps the shared summary columns to the report's own columns.
_REPORT_SUMMARY_COLUMNS = {
    table_row_counts: {"label": "tabla", "total": "total_registros"},
    fact_count: {"total": "total_registros_cargados"},
    flights_by_status: {"label": "estado_vuelo", "total": "numero_de_vuelos"},
    top_destinations: {"label": "aeropuerto_destino", "total": "cantidad_vuelos"},
    flights_by_gender: {"label": "genero", "total": "total_vuelos"},
    airline_revenue: {
        "label": "nombre_aerolinea",
        "revenue": "ingresos_totales_usd",
        "avg_price": "precio_promedio_boleto_usd",
    },
    top_routes_per_airline: {
        "label": "nombre_aerolinea",
        "origen": "origen",
        "destino": "destino",
        "total": "total_vuelos",
        "revenue": "ingresos_ruta_usd",
    },
}


def publish_reports(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Write all reports and both listings from a single warehouse snapshot, and return a summary of the reports.

    Each report is written as a table with its own schema and a ``place`` column that records the row order.
    """
    warehouse = open_warehouse(spark, location)
    revision = TableStore.open(
        spark, output or new_scratch_path(spark, "reports")
    ).revise()

    def write_report(report) -> None:
        revision.replace(
            report.__name__, number_rows(report(spark, warehouse), "place")
        )

    listing_tasks = [
        partial(write_fact_listing, warehouse, revision),
        partial(revision.replace, "time_listing", time_listing(spark, warehouse)),
    ]
    run_in_parallel(
        spark,
        [
            *listing_tasks,
            *[partial(write_report, report) for report in _REPORT_SUMMARY_COLUMNS],
        ],
    )
    store = revision.commit()

    summary = union_all(
        store.read(report.__name__).selectExpr(
            f"'{report.__name__}' AS report",
            "CAST(place AS INT) AS place",
            *[
                f"{report_column} AS {summary_column}"
                for summary_column, report_column in column_mapping.items()
            ],
        )
        for report, column_mapping in _REPORT_SUMMARY_COLUMNS.items()
    )
    return summary.select(
        "report", "place", "label", "origen", "destino", "total", "revenue", "avg_price"
    )
