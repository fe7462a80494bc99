"""Predict ticket fares, to impute missing prices and detect outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import (
    AIRLINE,
    BOOKING,
    CABIN,
    DEPARTURE,
    DESTINATION,
    DURATION,
    FACTS,
    ORIGIN,
    PRICE,
    Location,
    open_warehouse,
)
from starwright.functions.numbers import is_finite
from starwright.models.training import clamp, predict_amounts, split_by_year, year_trend
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import new_scratch_path, staging_area

PREDICTORS = (
    "airline",
    "cabin_class",
    "aircraft",
    "route",
    "month",
    "trend",
    "lead_band",
    "log_duration",
    "untimed_route",
)

_TYPICAL_MINUTES = 180


def fare_features(warehouse: Warehouse) -> DataFrame:
    """Return each fact's predictors, departure year and stored ``price``."""
    facts = warehouse.facts(
        airline=AIRLINE["nombre_aerolinea"],
        cabin_class=CABIN["clase"],
        aircraft=CABIN["aeronave"],
        origin=ORIGIN["airport_code"],
        destination=DESTINATION["airport_code"],
        booked=BOOKING["fecha"],
        **{column: DEPARTURE[column] for column in ("anio", "mes", "fecha")},
    )
    route = F.concat_ws("-", F.sort_array(F.array("origin", "destination")))
    has_duration = F.coalesce(F.col(DURATION) > 0, F.lit(False))
    lead_days = clamp(F.date_diff("fecha", "booked"), 0, 100)
    features = {
        "route": route,
        "month": F.col("mes").cast("string"),
        "trend": year_trend("anio"),
        # Fares change fastest just before departure, so the bins widen as lead time increases.
        "lead_band": F.floor(F.sqrt(lead_days)).cast("string"),
        "log_duration": F.when(
            has_duration, F.log(clamp(F.col(DURATION), 10, 1440) / _TYPICAL_MINUTES)
        ),
        # Cancelled flights have no duration, so the route also serves as a proxy for distance.
        "untimed_route": F.when(~has_duration, route),
    }
    return facts.withColumns(features).select(
        FACTS.id, "anio", F.col(PRICE).alias("price"), *PREDICTORS
    )


def expected_fares(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Train on positive prices from earlier years, then predict the latest year's and all missing prices."""
    price = F.col("price")
    is_valid = (price > 0) & is_finite(price) & F.isnotnull("anio")
    tickets = fare_features(open_warehouse(spark, location)).filter(
        is_valid | F.isnull(price)
    )
    with staging_area(spark) as stage:
        tickets = split_by_year(stage(tickets), "anio", "price")
        return predict_amounts(
            tickets,
            PREDICTORS,
            "price",
            [FACTS.id],
            output or new_scratch_path(spark, "model"),
        )
