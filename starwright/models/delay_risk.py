"""Predict the probability of a flight delay from features available at booking time."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import (
    AIRLINE,
    DEPARTURE,
    DESTINATION,
    FACTS,
    ORIGIN,
    Location,
    normalize_status,
    open_warehouse,
)
from starwright.models.training import (
    HOLDOUT_FILTER,
    TRAINING_FILTER,
    clamp,
    fit_hashed_pipeline,
    record_run,
    split_by_year,
)
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import new_scratch_path, staging_area

PREDICTORS = ("airline", "origin", "destination", "month", "weekday", "hour")

# No outcome is certain, and a probability of exactly 0 or 1 could make the log loss infinite.
_PROBABILITY_EPSILON = 1e-6


def flight_features(warehouse: Warehouse) -> DataFrame:
    """Return each fact's predictors, departure year and ``delayed`` label (null unless delayed or on time)."""
    facts = warehouse.facts(
        airline=AIRLINE["nombre_aerolinea"],
        origin=ORIGIN["airport_code"],
        destination=DESTINATION["airport_code"],
        **{column: DEPARTURE[column] for column in ("anio", "mes", "fecha", "hora")},
    )
    features = {
        "month": F.col("mes").cast("string"),
        "weekday": F.dayname("fecha"),
        "hour": F.substring("hora", 1, 2),
        "delayed": F.when(
            normalize_status().isin("ON_TIME", "DELAYED"),
            normalize_status() == "DELAYED",
        ),
    }
    return facts.withColumns(features).select(FACTS.id, "anio", "delayed", *PREDICTORS)


def score_flights(flights: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the delay ``probability``, defaulting to 0.5 if there is no model."""
    if model is None:
        return flights.withColumn("probability", F.lit(0.5))
    return model.transform(flights).withColumn(
        "probability", _clip_probability(vector_to_array("probability")[1])
    )


def delay_risk(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Train on earlier years and score the latest. Record log loss for the model and a mean delay rate baseline."""
    flights = flight_features(open_warehouse(spark, location)).dropna(
        subset=["anio", "delayed"]
    )
    with staging_area(spark) as stage:
        flights = split_by_year(stage(flights), "anio", "delayed")
        train_df = flights.filter(TRAINING_FILTER).withColumn(
            "label", F.col("delayed").cast("double")
        )
        model = fit_hashed_pipeline(
            train_df, PREDICTORS, LogisticRegression(family="binomial")
        )
        delay_rate = train_df.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]

        def evaluate(holdout_df: DataFrame) -> DataFrame:
            return holdout_df.agg(
                F.count("*").alias("held_out_rows"),
                _log_loss(F.col("probability")).alias("log_loss"),
                _log_loss(_clip_probability(F.lit(delay_rate))).alias(
                    "baseline_log_loss"
                ),
            )

        scored = score_flights(flights.filter(HOLDOUT_FILTER), model).select(
            "part", FACTS.id, "delayed", "probability"
        )
        return record_run(
            output or new_scratch_path(spark, "model"), model, scored, evaluate
        )


def _clip_probability(probability: Column) -> Column:
    return clamp(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)


def _log_loss(probability: Column) -> Column:
    return F.avg(
        -F.log(F.when(F.col("delayed"), probability).otherwise(1 - probability))
    )
