"""The flight dashboard: a full refresh of all visuals, and on-demand queries for individual ones."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.kpis import delay_by_year_and_airline, compute_yearly_delay
from starwright.flights.loading import load_delivery_files
from starwright.flights.schema import (
    AIRLINE,
    CABIN,
    DESTINATION,
    FLIGHT_STAR,
    PASSENGER,
    Location,
    open_warehouse,
)
from starwright.flights.slicers import (
    NO_FILTERS,
    Slicers,
    measures,
    compute_sliced_measures,
)
from starwright.functions.totals import compute_partial_totals
from starwright.plans.visuals import CARD, union_visual_data
from starwright.sources.scratch import checkpoint, new_scratch_path
from starwright.sources.store import TableStore, publish_tables

# Default dashboard filters: three airlines at six hubs, in the 2024 high season.
DEFAULT_VIEW = Slicers(
    airlines=("Aerovelmar", "Brumaval Air", "Líneas Ñandiral"),
    destinations=("QAV", "XEL", "QOM", "XUN", "QIR", "XAD"),
    months=(3, 10),
    year=2024,
)
ALL_YEARS_VIEW = replace(DEFAULT_VIEW, year=None)

YEARLY_DELAY_TABLE = "delay_by_year_and_airline"

_CHART_AXES = {
    "top_destinations": ("destination", "flights"),
    "class_share": ("clase", "share"),
    "gender_share": ("genero", "share"),
    "airline_delay": ("airline", "total_delay"),
    "airline_revenue": ("airline", "revenue"),
    "price_trend": ("lpad(string(mes), 2, '0')", "avg_price"),
}


def _select_top_destinations(destinations_df: DataFrame, n: int = 5) -> DataFrame:
    return destinations_df.orderBy(F.desc("flights"), "destination").limit(n)


def _with_share(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "share", F.col("flights") / counts_df.agg(F.sum("flights")).scalar()
    )


def refresh_dashboard(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    slicers: Slicers = DEFAULT_VIEW,
) -> DataFrame:
    """Overwrite each visual's table, and return the data for the cards and single-axis charts.

    The fact table is scanned once and pre-aggregated to the finest grain that any visual needs.
    """
    facts_df = open_warehouse(spark, location).facts(
        selection=slicers.selection,
        **slicers.labels,
        carrier=AIRLINE["id_aerolinea"],
        date=slicers.date_role["id_tiempo"],
        clase=CABIN["clase"],
        cabin=CABIN["id_cabina"],
        genero=PASSENGER["genero"],
        passenger=PASSENGER["id_pasajero"],
    )
    match_flags = [
        F.isnotnull(role).alias(f"has_{role}")
        for role in ("carrier", "date", "cabin", "passenger")
    ]
    grouped = facts_df.groupBy(*slicers.labels, "clase", "genero", *match_flags)
    totals_df = checkpoint(grouped.agg(*compute_partial_totals(FLIGHT_STAR.measures)))

    def aggregate_by(
        group_column: str, measure: str, where: str | None = None
    ) -> DataFrame:
        return (
            totals_df.filter(where or F.isnotnull(group_column))
            .groupBy(group_column)
            .agg(*measures(measure))
        )

    matched_totals_df = totals_df.filter("has_carrier AND has_date")
    visuals = {
        "top_destinations": _select_top_destinations(
            aggregate_by("destination", "flights")
        ),
        "class_share": _with_share(aggregate_by("clase", "flights", where="has_cabin")),
        "gender_share": _with_share(
            aggregate_by("genero", "flights", where="has_passenger")
        ),
        "airline_delay": aggregate_by("airline", "total_delay"),
        "airline_revenue": aggregate_by("airline", "revenue"),
        "price_trend": aggregate_by("mes", "avg_price"),
        YEARLY_DELAY_TABLE: compute_yearly_delay(
            matched_totals_df.withColumnRenamed("airline", "nombre_aerolinea")
        ),
        CARD: totals_df.agg(
            *measures("flights", "total_delay", "avg_price", "avg_duration")
        ),
    }
    return union_visual_data(
        publish_tables(spark, output or new_scratch_path(spark, "dashboard"), visuals),
        _CHART_AXES,
    )


def deliver_to_dashboard(
    spark: SparkSession,
    files: str,
    location: Location,
    output: str,
    slicers: Slicers = ALL_YEARS_VIEW,
    *,
    gzip_audit: bool = False,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Load ticket CSV files and refresh the dashboard only if the load succeeds.

    Returns the delay by year and airline, with the pre-load values for comparison.
    """
    warehouse_before = open_warehouse(spark, location, allow_new=True)
    warehouse_after = load_delivery_files(
        spark,
        files,
        warehouse_before,
        gzip_audit=gzip_audit,
        strict=strict,
        multiline=multiline,
    )
    refresh_dashboard(spark, warehouse_after, output, slicers)
    current_df = TableStore.open(spark, output).read(YEARLY_DELAY_TABLE).alias("now")
    previous_df = delay_by_year_and_airline(spark, warehouse_before, slicers).alias(
        "earlier"
    )
    join_conditions = [
        F.equal_null(f"now.{key}", f"earlier.{key}")
        for key in ("anio", "nombre_aerolinea")
    ]
    return current_df.join(previous_df, join_conditions, "left").selectExpr(
        "now.*",
        "zeroifnull(earlier.flights) AS flights_before",
        "earlier.total_delay AS delay_before",
    )


def get_busiest_destinations(
    spark: SparkSession, location: Location, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the top five destinations by flight count, filtered by ``slicers``."""
    return _select_top_destinations(
        compute_sliced_measures(
            spark,
            location,
            slicers,
            ["flights"],
            destination=DESTINATION["airport_code"],
        )
    )


def _aggregate_by_month(
    spark: SparkSession, location: Location, slicers: Slicers, measure: str
) -> DataFrame:
    date_role = slicers.date_role
    return compute_sliced_measures(
        spark,
        location,
        slicers,
        [measure],
        anio=date_role["anio"],
        mes=date_role["mes"],
    )


def flights_by_month(
    spark: SparkSession, location: Location, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the flight count per month, filtered by ``slicers``."""
    return _aggregate_by_month(spark, location, slicers, "flights")


def delay_by_month(
    spark: SparkSession, location: Location, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the total delay in minutes per month (not cumulative)."""
    return _aggregate_by_month(spark, location, slicers, "total_delay")


def price_by_month(
    spark: SparkSession, location: Location, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the average ticket price per month."""
    return _aggregate_by_month(spark, location, slicers, "avg_price")


def duration_by_month(
    spark: SparkSession, location: Location, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the average flight duration per month."""
    return _aggregate_by_month(spark, location, slicers, "avg_duration")


def revenue_by_airline(
    spark: SparkSession, location: Location, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the ticket revenue per airline name."""
    return compute_sliced_measures(
        spark, location, slicers, ["revenue"], airline=AIRLINE["nombre_aerolinea"]
    )


def average_price(
    spark: SparkSession, location: Location, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the overall average ticket price as a single row."""
    return compute_sliced_measures(spark, location, slicers, ["avg_price"])
