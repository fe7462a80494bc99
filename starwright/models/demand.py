"""Forecast monthly demand per destination as an annual level multiplied by a seasonal profile.

A few years of data are too sparse for a small airport, so estimates are pooled: all destinations share the
network trend, and each one's seasonality is shrunk towards the network's, more so at low ticket volumes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.flights.schema import DEPARTURE, DESTINATION, Location, open_warehouse
from starwright.functions.totals import row_count
from starwright.models.training import (
    EVALUATION,
    HOLDOUT_FILTER,
    PREDICTIONS,
    TRAINING_FILTER,
    split_by_year,
)
from starwright.sources.scratch import checkpoint, new_scratch_path
from starwright.sources.store import publish_tables

# Fraction of the historical trend that is expected to continue.
TREND_DAMPING = 0.5
# Prior weight of the network's seasonal profile, as a pseudo-count of tickets per destination.
NETWORK_TICKETS = 20_000


def _estimate_network_growth(train_df: DataFrame, year: Column) -> DataFrame:
    """Return one row with the number of training ``years`` and the ``growth`` factor of ``year`` over their mean."""
    yearly = train_df.groupBy("anio").agg(F.sum("tickets").alias("tickets"))
    trend = (
        TREND_DAMPING
        * F.zeroifnull(F.regr_slope("tickets", "anio"))
        * (year - F.avg("anio"))
    )
    return yearly.agg(
        F.count("*").alias("years"),
        F.greatest(1 + trend / F.avg("tickets"), F.lit(0.0)).alias("growth"),
    )


def forecast_year(train_df: DataFrame, year: int | None) -> DataFrame:
    """Return 12 months of ``forecast`` and flat ``baseline`` per destination, given ``tickets`` per year and month."""
    num_years, growth = _estimate_network_growth(train_df, F.lit(year)).first()
    month_spine = (
        train_df.select("destination")
        .distinct()
        .selectExpr("*", "explode(sequence(1, 12)) AS mes", "0")
    )
    history = train_df.select("destination", "mes", "tickets").union(month_spine)
    monthly = history.groupBy("destination", "mes").agg(
        F.sum("tickets").alias("tickets")
    )

    destination_total = F.sum("tickets").over(Window.partitionBy("destination"))
    network_monthly = monthly.groupBy("mes").agg(
        F.sum("tickets").alias("network_tickets")
    )
    network_share = F.col("network_tickets") / train_df.agg(F.sum("tickets")).scalar()
    seasonal_share = (F.col("tickets") + NETWORK_TICKETS * network_share) / (
        destination_total + NETWORK_TICKETS
    )
    annual_mean = F.try_divide(destination_total, F.lit(num_years))
    return monthly.join(F.broadcast(network_monthly), "mes").select(
        "destination",
        F.lit(year).cast("int").alias("anio"),
        "mes",
        (annual_mean * growth * seasonal_share).alias("forecast"),
        (annual_mean / 12).alias("baseline"),
    )


def destination_demand(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Forecast the latest year from earlier ones. Record the error of the forecast and of a monthly mean baseline."""
    keys = {
        "destination": DESTINATION["airport_code"],
        "anio": DEPARTURE["anio"],
        "mes": DEPARTURE["mes"],
    }
    totals = (
        open_warehouse(spark, location)
        .totals(**keys)
        .dropna(subset=list(keys))
        .filter("mes BETWEEN 1 AND 12")
    )
    monthly = split_by_year(
        checkpoint(totals.groupBy(*keys).agg(row_count().alias("tickets"))),
        "anio",
        "tickets",
    )

    forecast = forecast_year(
        monthly.filter(TRAINING_FILTER), monthly.agg(F.max("anio")).first()[0]
    )
    backtest = forecast.join(
        monthly.filter(HOLDOUT_FILTER), list(keys), "left"
    ).withColumn("actual", F.zeroifnull("tickets"))
    backtest = checkpoint(backtest)
    error_exprs = [
        "sum(abs(actual - forecast)) AS absolute_error",
        "sum(abs(actual - baseline)) AS baseline_error",
    ]
    tables = {
        PREDICTIONS: backtest.select(*keys, "actual", "forecast"),
        EVALUATION: backtest.selectExpr("sum(actual) AS held_out_rows", *error_exprs),
    }
    return publish_tables(
        spark, output or new_scratch_path(spark, "forecast"), tables
    ).read(PREDICTIONS)
