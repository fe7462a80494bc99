"""Segment passengers by flight count, average fare and baggage using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import PASSENGER, PRICE, Location, open_warehouse
from starwright.functions.numbers import is_finite
from starwright.functions.totals import mean, row_count, total
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import new_scratch_path, staging_area
from starwright.sources.store import TableStore

SEGMENTS_TABLE = "passenger_segments"
CENTROIDS_TABLE = "segment_centres"

# Flight counts and prices span orders of magnitude, so they are log-transformed.
_FEATURE_EXPRESSIONS = {
    "z_flights": "ln(flights)",
    "z_price": "ln(avg_price)",
    "z_bags": "avg_bags",
}


def passenger_features(warehouse: Warehouse) -> DataFrame:
    """Return each passenger's paid flight count, mean price and mean number of bags."""
    is_paid = (F.col(PRICE) > 0) & is_finite(F.col(PRICE))
    totals = warehouse.totals(
        where=is_paid, passenger_id=PASSENGER["passenger_id"]
    ).dropna(subset="passenger_id")
    return totals.groupBy("passenger_id").agg(
        row_count().alias("flights"),
        mean(PRICE).alias("avg_price"),
        (F.zeroifnull(total("bags_total")) / row_count()).alias("avg_bags"),
    )


def assign_segments(features: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add the standardized ``point`` and 1-based k-means ``segment``. ``features`` is scanned multiple times."""
    points = _standardize_features(features)
    if points.isEmpty():
        return points.withColumn("segment", F.lit(1))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    model = KMeans(k=segments, seed=seed, maxIter=40, tol=0.01).fit(vectors)
    assignments = model.transform(vectors).select(
        *points.columns, (F.col("prediction") + 1).alias("segment")
    )
    cluster_sizes = dict(enumerate(model.summary.clusterSizes, start=1))
    for empty_segment in (
        segment for segment in range(1, segments + 1) if not cluster_sizes.get(segment)
    ):
        assignments = _fill_empty_segment(assignments, empty_segment)
    return assignments


def _standardize_features(features: DataFrame) -> DataFrame:
    exprs = _FEATURE_EXPRESSIONS.values()
    moments = [
        f"array(avg({expr}), IF(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
        for expr in exprs
    ]
    z_scores = [
        (F.expr(expr) - avg) / stddev if stddev else F.lit(0.0)
        for expr, (avg, stddev) in zip(exprs, features.selectExpr(*moments).first())
    ]
    return features.withColumn("point", F.array(*z_scores))


def _fill_empty_segment(assignments: DataFrame, empty_segment: int) -> DataFrame:
    """Reassign a point to an empty segment from a segment with several distinct points, if there is one.

    K-means can leave a cluster empty when most points are identical.
    """
    bounds = assignments.groupBy("segment").agg(
        F.min("point").alias("low"), F.max("point").alias("high")
    )
    segment_to_split = bounds.filter("low != high").orderBy("segment").first()
    if segment_to_split is None:
        return assignments
    segment = F.when(
        F.col("point") == F.lit(segment_to_split.high), empty_segment
    ).otherwise(F.col("segment"))
    return assignments.withColumn("segment", segment)


def passenger_segments(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    *,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Write the segment assignments and each segment's size and standardized centroid. Return the assignments."""
    revision = TableStore.open(
        spark, output or new_scratch_path(spark, "segments")
    ).revise()
    with staging_area(spark) as stage:
        assignments = assign_segments(
            stage(passenger_features(open_warehouse(spark, location))), segments, seed
        )
        centroid_exprs = [
            F.avg(F.get("point", index)).alias(name)
            for index, name in enumerate(_FEATURE_EXPRESSIONS)
        ]
        centroids = assignments.groupBy("segment").agg(
            F.count("*").alias("passengers"), *centroid_exprs
        )
        revision.replace_all(
            {SEGMENTS_TABLE: assignments.drop("point"), CENTROIDS_TABLE: centroids}
        )
    return revision.commit().read(SEGMENTS_TABLE)
