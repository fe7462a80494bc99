"""KPI trends and breakdowns for the flight warehouse. Cancelled and duplicate facts are included throughout."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.flights.schema import (
    AIRLINE,
    BOOKING,
    CABIN,
    CHANNEL,
    DATE_ROLES,
    DELAY,
    DEPARTURE,
    DESTINATION,
    FACTS,
    FLIGHT_STAR,
    PASSENGER,
    PRICE,
    TIMES,
    Location,
    open_warehouse,
    was_flown,
)
from starwright.flights.slicers import NO_FILTERS, Slicers, measures
from starwright.functions.totals import compute_partial_totals, share_of_group
from starwright.operators.ordering import top_per_group

_DEPARTURE_MONTH = {"anio": DEPARTURE["anio"], "mes": DEPARTURE["mes"]}
_AIRLINE_NAME = {"nombre_aerolinea": AIRLINE["nombre_aerolinea"]}


def monthly_series(spark: SparkSession, location: Location) -> DataFrame:
    """Return flight count, total delay, mean price and mean duration by departure, arrival and booking month."""
    warehouse = open_warehouse(spark, location)
    date_keys = [
        F.col(role.foreign_key).alias(name) for name, role in DATE_ROLES.items()
    ]
    # Unpivot the three date roles to use one scan and one join instead of three.
    unpivoted = warehouse.read(FACTS).unpivot(
        list(FLIGHT_STAR.measures), date_keys, "date_role", TIMES.id
    )
    totals = unpivoted.groupBy("date_role", TIMES.id).agg(
        *compute_partial_totals(FLIGHT_STAR.measures)
    )
    totals_with_dates = totals.join(warehouse.read(TIMES), TIMES.id).dropna(
        subset=["anio", "mes"]
    )
    aggregates = measures("flights", "total_delay", "avg_price", "avg_duration")
    return totals_with_dates.groupBy("date_role", "anio", "mes").agg(*aggregates)


def top_destinations_by_month(
    spark: SparkSession, location: Location, n: int = 5
) -> DataFrame:
    """Return the ``n`` busiest destinations per departure month, with their share of that month's flights."""
    labels = {"destination": DESTINATION["airport_code"], **_DEPARTURE_MONTH}
    totals = (
        open_warehouse(spark, location).totals(**labels).dropna(subset=list(labels))
    )
    counts = (
        totals.groupBy(*labels)
        .agg(*measures("flights"))
        .withColumn("share", share_of_group("flights", "anio", "mes"))
    )
    busiest = top_per_group(
        counts, ["anio", "mes"], [F.desc("flights"), "destination"], n, "place"
    )
    return busiest.select("anio", "mes", "place", "destination", "flights", "share")


def class_share(spark: SparkSession, location: Location) -> DataFrame:
    """Return each airline's flight count, share of flights and revenue by cabin class."""
    totals = open_warehouse(spark, location).totals(
        **_AIRLINE_NAME, clase=CABIN["clase"], required=[AIRLINE, CABIN]
    )
    class_totals = totals.groupBy("nombre_aerolinea", "clase").agg(
        *measures("flights", "revenue")
    )
    flight_share = share_of_group("flights", "nombre_aerolinea").alias("share")
    return class_totals.select(
        "nombre_aerolinea", "clase", "flights", flight_share, "revenue"
    )


def gender_share(spark: SparkSession, location: Location) -> DataFrame:
    """Return each gender's share of flights, overall and by nationality, destination and cabin class."""
    labels = {
        "destination": DESTINATION["airport_code"],
        "class": CABIN["clase"],
        "nationality": PASSENGER["nacionalidad"],
    }
    facts = open_warehouse(spark, location).facts(
        **labels, genero=PASSENGER["genero"], required=[PASSENGER]
    )
    base_counts = (
        facts.groupBy("genero", *labels)
        .agg(F.count("*").alias("flights"))
        .withColumn("all", F.lit("all"))
    )
    segments = base_counts.unpivot(
        ["genero", "flights"], ["all", *labels], "breakdown", "segment"
    ).dropna(subset="segment")
    counts = segments.groupBy("breakdown", "segment", "genero").agg(
        F.sum("flights").alias("flights")
    )
    return counts.withColumn("share", share_of_group("flights", "breakdown", "segment"))


def delay_by_year_and_airline(
    spark: SparkSession, location: Location, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return delay minutes of the selected flights per year and airline, with each airline's share of the yearly total."""
    date_role = slicers.date_role
    warehouse = open_warehouse(spark, location)
    totals = warehouse.totals(
        **_AIRLINE_NAME,
        anio=date_role["anio"],
        required=[AIRLINE, date_role],
        selection=slicers.selection
    )
    return compute_yearly_delay(totals)


def compute_yearly_delay(totals: DataFrame) -> DataFrame:
    """Compute :func:`delay_by_year_and_airline` from partial totals with ``anio`` and ``nombre_aerolinea`` columns."""
    delays = totals.groupBy("anio", "nombre_aerolinea").agg(
        *measures("flights", "total_delay")
    )
    return delays.withColumn("share", share_of_group("total_delay", "anio"))


def year_over_year(spark: SparkSession, location: Location) -> DataFrame:
    """Compare each airline's monthly totals with the same month of the prior year, and add year-to-date revenue."""
    labels = {**_AIRLINE_NAME, **_DEPARTURE_MONTH}
    totals = (
        open_warehouse(spark, location).totals(**labels).dropna(subset=list(labels))
    )
    monthly_totals = totals.groupBy(*labels).agg(*measures("flights", "revenue"))
    # Unlike lag, a range frame always yields null when the month is missing from the prior year.
    prior_year_window = (
        Window.partitionBy("nombre_aerolinea", "mes")
        .orderBy("anio")
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("nombre_aerolinea", "anio").orderBy("mes")
    prior_flights = F.max("flights").over(prior_year_window)
    return monthly_totals.repartition("nombre_aerolinea").withColumns(
        {
            "prior_flights": prior_flights,
            "prior_revenue": F.max("revenue").over(prior_year_window),
            "flights_ratio": F.col("flights") / prior_flights,
            "ytd_revenue": F.sum("revenue").over(ytd_window),
        }
    )


def airline_punctuality(
    spark: SparkSession, location: Location, delay_threshold: float = 15.0
) -> DataFrame:
    """Return on-time performance per airline and year, counting each departure once regardless of ticket count.

    A departure is identified by airline, flight number and departure time. It is cancelled if all its tickets are;
    otherwise its delay is the maximum over its flown tickets. Delays up to ``delay_threshold`` minutes count as on time.
    """
    labels = {
        **_AIRLINE_NAME,
        **{column: DEPARTURE[column] for column in ("anio", "fecha", "hora")},
    }
    tickets = (
        open_warehouse(spark, location)
        .facts(**labels)
        .dropna(subset=[*labels, "flight_number", "status"])
    )
    departures = tickets.groupBy(*labels, "flight_number").agg(
        F.bool_or(was_flown()).alias("flown"),
        F.max(F.when(was_flown(), F.col(DELAY))).alias("delay"),
    )
    return departures.groupBy("nombre_aerolinea", "anio").agg(
        F.count("*").alias("departures"),
        F.count_if(~F.col("flown")).alias("cancelled"),
        F.avg((F.col("delay") <= delay_threshold).cast("int")).alias("on_time_share"),
        F.avg("delay").alias("avg_delay"),
    )


def booking_lead_time(spark: SparkSession, location: Location) -> DataFrame:
    """Return flight count, mean price and bag totals by channel, payment method and booking lead time in whole weeks."""
    facts = open_warehouse(spark, location).facts(
        canal_venta=CHANNEL["canal_venta"],
        metodo_pago=CHANNEL["metodo_pago"],
        departed=DEPARTURE["fecha"],
        booked=BOOKING["fecha"],
        required=[CHANNEL, DEPARTURE, BOOKING],
    )
    lead_weeks = (
        F.floor(F.date_diff("departed", "booked") / 7).cast("int").alias("lead_weeks")
    )
    return (
        facts.dropna(subset=["departed", "booked"])
        .groupBy("canal_venta", "metodo_pago", lead_weeks)
        .agg(
            F.count("*").alias("flights"),
            F.avg(PRICE).alias("avg_price"),
            F.sum("bags_total").alias("bags_total"),
            F.sum("bags_checked").alias("bags_checked"),
        )
    )
