"""Shared training utilities: the train/holdout split by year, feature hashing, and regression on positive amounts.

Each job writes ``predictions`` and ``evaluation`` tables to its output location and includes the
fitted pipeline in the same commit, so the three are always consistent.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.medians import median
from starwright.sources.store import TableStore

TRAINING_FILTER = "part = 'training'"
HOLDOUT_FILTER = "part = 'held_out'"
SCORING_FILTER = "part != 'training'"

MODEL = "model"
PREDICTIONS = "predictions"
EVALUATION = "evaluation"

# Feature hashing fixes the model size regardless of cardinality, and handles null and unseen categories.
NUM_FEATURES = 1 << 15
# Ridge penalty strength as a pseudo-count of rows, so it shrinks rare categories but barely affects common ones.
PRIOR_ROWS = 5.0
SOLVER_PARAMS = {"maxIter": 30, "tol": 1e-4, "standardization": False}


def split_by_year(df: DataFrame, year_col: str, label_col: str) -> DataFrame:
    """Add ``part``: ``unlabelled`` for null labels, ``held_out`` for the latest labelled year, else ``training``."""
    max_year = df.filter(F.isnotnull(label_col)).agg(F.max(year_col)).first()[0]
    part = (
        F.when(F.isnull(label_col), "unlabelled")
        .when(F.col(year_col) == max_year, "held_out")
        .otherwise("training")
    )
    return df.withColumn("part", part)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]`` so that a single outlier can't dominate the fit. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def year_trend(year_col: str) -> Column:
    """Centre and scale the year so that a model can extrapolate a linear trend to unseen years."""
    return clamp((F.col(year_col) - 2023.0) / 5, -10.0, 10.0)


def fit_hashed_pipeline(
    train_df: DataFrame, predictors: Sequence[str], estimator: Estimator
) -> PipelineModel | None:
    """Fit a linear estimator on hashed predictors. Strings and booleans are categorical; numbers are used as is.

    Returns None if the training set is empty.
    """
    num_rows = train_df.count()
    if num_rows == 0:
        return None
    hasher = FeatureHasher(
        numFeatures=NUM_FEATURES, inputCols=list(predictors), outputCol="features"
    )
    return Pipeline(
        stages=[
            hasher,
            estimator.setParams(regParam=PRIOR_ROWS / num_rows, **SOLVER_PARAMS),
        ]
    ).fit(train_df)


def fit_amount_model(
    train_df: DataFrame, predictors: Sequence[str], label_col: str
) -> PipelineModel | None:
    """Fit a regression pipeline that adds a ``predicted`` amount, clipped to the range seen in training.

    Prices and salaries vary multiplicatively, so the label is log-transformed. This also targets the
    median amount, which minimizes the absolute error.
    """
    model = fit_hashed_pipeline(
        train_df.withColumn("label", F.log(label_col)),
        predictors,
        LinearRegression(solver="l-bfgs"),
    )
    if model is None:
        return None
    low, high = train_df.agg(F.min(label_col), F.max(label_col)).first()
    statement = f"SELECT *, greatest({low!r}D, least({high!r}D, exp(prediction))) AS predicted FROM __THIS__"
    return PipelineModel([*model.stages, SQLTransformer(statement=statement)])


def predict_amounts(
    df: DataFrame,
    predictors: Sequence[str],
    label_col: str,
    passthrough_cols: Sequence[str],
    output: str,
) -> DataFrame:
    """Fit on the training split, score the other rows, and record the MAE against a training median baseline."""
    train_df = df.filter(TRAINING_FILTER)
    model = fit_amount_model(train_df, predictors, label_col)
    scoring_df = df.filter(SCORING_FILTER)
    scored = (
        model.transform(scoring_df)
        if model
        else scoring_df.withColumn("predicted", F.lit(None).cast("double"))
    )
    baseline = median(train_df, label_col)

    def evaluate(holdout_df: DataFrame) -> DataFrame:
        return holdout_df.agg(
            F.count("*").alias("held_out_rows"),
            F.avg(F.abs(F.col(label_col) - F.col("predicted"))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(F.col(label_col) - F.lit(baseline))).alias("baseline_error"),
        )

    return record_run(
        output,
        model,
        scored.select("part", *passthrough_cols, label_col, "predicted"),
        evaluate,
    )


def record_run(
    output: str,
    model: PipelineModel | None,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Commit the model, its predictions and their holdout evaluation. Return the predictions."""
    revision = TableStore.open(predictions.sparkSession, output).revise()
    revision.replace(PREDICTIONS, predictions)
    revision.replace(
        EVALUATION, evaluate(revision.read(PREDICTIONS).filter(HOLDOUT_FILTER))
    )
    revision.attach(MODEL, model.save if model else None)
    return revision.commit().read(PREDICTIONS).drop("part")


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the pipeline saved at ``output`` by the latest run, for scoring new data."""
    model_paths = TableStore.open(spark, output).folders(MODEL)
    if not model_paths:
        raise FileNotFoundError(f"There is no model at {output}")
    return PipelineModel.load(model_paths[0])
