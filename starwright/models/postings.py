"""Impute missing salaries and displacement risk ratings in job postings."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.models.training import (
    SCORING_FILTER,
    TRAINING_FILTER,
    clamp,
    fit_hashed_pipeline,
    predict_amounts,
    record_run,
    split_by_year,
    year_trend,
)
from starwright.postings.cleaning import read_cleaned_postings
from starwright.sources.scratch import new_scratch_path, staging_area

RISK_LEVELS = ["Low", "Medium", "High"]

SALARY_PREDICTORS = (
    "trend",
    "country",
    "region",
    "company_size",
    "industry",
    "job_title",
    "seniority",
    "ai_mentioned",
    "intensity",
)
RISK_PREDICTORS = (
    "automation",
    "intensity",
    "reskilling_required",
    "unscored_industry",
    "unscored_title",
)


def posting_features(postings: DataFrame) -> DataFrame:
    """Add derived feature columns to cleaned postings."""
    # Centre the scores so that a missing value, which contributes nothing to a prediction, acts as the midpoint.
    centred_scores = {
        name: (clamp(F.col(score_col), 0.0, 1.0) - 0.5) * 5
        for name, score_col in {
            "automation": "automation_risk",
            "intensity": "ai_intensity",
        }.items()
    }
    is_unscored = F.isnull("automation_risk")
    return postings.withColumns(
        {
            **centred_scores,
            "trend": year_trend("year"),
            "unscored_industry": F.when(is_unscored, F.col("industry")),
            "unscored_title": F.when(is_unscored, F.col("job_title")),
        }
    )


def _read_distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Read postings with their features, deduplicated so that reposted jobs are not overweighted."""
    return posting_features(read_cleaned_postings(spark, folder).distinct())


def expected_salaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on positive salaries from earlier years, then predict the latest year's and all missing salaries."""
    with staging_area(spark) as stage:
        postings = stage(_read_distinct_postings(spark, folder)).filter(
            "salary IS NULL OR (salary > 0 AND year IS NOT NULL)"
        )
        postings = split_by_year(postings, "year", "salary")
        output = output or new_scratch_path(spark, "model")
        return predict_amounts(
            postings, SALARY_PREDICTORS, "salary", ["job_id", "year"], output
        )


def fit_risk_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a classification pipeline whose ``predicted`` column holds one of the ``RISK_LEVELS``."""
    label = F.array_position(F.lit(RISK_LEVELS), F.col("displacement_risk")) - 1
    model = fit_hashed_pipeline(
        train_df.withColumn("label", label),
        RISK_PREDICTORS,
        LogisticRegression(family="multinomial"),
    )
    if model is None:
        return None
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=RISK_LEVELS
    )
    return PipelineModel([*model.stages, label_converter])


def displacement_ratings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on ratings from earlier years, then predict ratings for the latest year and all unrated postings.

    The evaluation is a confusion matrix: the count of holdout postings per actual and predicted rating.
    """
    rating = F.col("displacement_risk")
    is_rated = rating.isin(RISK_LEVELS) & F.isnotnull("year")
    with staging_area(spark) as stage:
        postings = stage(_read_distinct_postings(spark, folder)).filter(
            is_rated | F.isnull(rating)
        )
        postings = split_by_year(postings, "year", "displacement_risk")
        model = fit_risk_model(postings.filter(TRAINING_FILTER))
        scoring_df = postings.filter(SCORING_FILTER)
        scored = (
            model.transform(scoring_df)
            if model
            else scoring_df.withColumn("predicted", F.lit(None).cast("string"))
        )
        return record_run(
            output or new_scratch_path(spark, "model"),
            model,
            scored.select("part", "job_id", "year", rating, "predicted"),
            lambda holdout_df: holdout_df.groupBy(rating, "predicted").agg(
                F.count("*").alias("postings")
            ),
        )
