"""Detection of tickets that arrive after their period was reported or have a missing or invalid departure time.

A watermark would depend on how Spark groups files into micro-batches, and would silently drop late
rows. Instead, the cutoff advances once per delivery, and flagged tickets are retained.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.errors import DataQualityError
from starwright.functions.datetimes import format_iso_timestamp, parse_timestamp
from starwright.operators.joins import Lookup, look_up
from starwright.operators.ordering import with_preceding_max
from starwright.operators.reshaping import union_all
from starwright.sources.scratch import staging_area
from starwright.sources.store import TableStore
from starwright.streaming.runtime import start_increments

DELIVERIES = "deliveries"
FLAGGED_TICKETS = "flagged_tickets"
LATENESS_STATUSES = ("undated", "future", "late", "timely")

_DELIVERIES_SCHEMA = (
    "batch_no int, latest timestamp_ntz, cutoff timestamp_ntz, "
    + ", ".join(f"{status} bigint" for status in LATENESS_STATUSES)
)


def start_lateness_watch(
    tickets: DataFrame, output: str, interval: str | None = None, grace_days: int = 7
) -> StreamingQuery:
    """Count each delivery's tickets by lateness status, and append those that aren't timely to a side table.

    A delivery's cutoff is ``grace_days`` before the latest valid departure (at or before ``received_at``)
    across all earlier deliveries. Deliveries must arrive in ascending order; a micro-batch may contain
    several deliveries or part of one.
    """

    def process_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        revision = store.revise()
        stats_df = store.read(DELIVERIES, _DELIVERIES_SCHEMA)
        with staging_area(store.spark) as stage:
            parsed_df = stage(
                batch_df.withColumn(
                    "departure", parse_timestamp(F.col("departure_datetime"))
                )
            )
            min_delivery, max_delivery = parsed_df.agg(
                F.min("batch_no"), F.max("batch_no")
            ).first()
            high_water_mark = store.progress.get("batch_no")
            if (
                None not in (min_delivery, high_water_mark)
                and min_delivery < high_water_mark
            ):
                raise DataQualityError(
                    f"Delivery {min_delivery} arrived after delivery {high_water_mark}"
                )

            cutoffs_df = stage(_compute_cutoffs(stats_df, parsed_df, grace_days))
            classified_df = look_up(
                parsed_df, [Lookup(cutoffs_df, ["batch_no"])], ["row_id"]
            ).withColumn("verdict", _classify_lateness())
            revision.append(
                FLAGGED_TICKETS,
                classified_df.filter("verdict != 'timely'").drop("latest"),
            )
            revision.replace(
                DELIVERIES, _aggregate_delivery_stats(stats_df, classified_df)
            )
        revision.commit(
            increment=batch_id,
            batch_no=high_water_mark if max_delivery is None else max_delivery,
        )

    return start_increments(tickets, output, process_batch, interval)


def read_lateness(spark: SparkSession, output: str) -> DataFrame:
    """Read each delivery's cutoff and ticket counts by lateness status."""
    return (
        TableStore.open(spark, output)
        .read(DELIVERIES, _DELIVERIES_SCHEMA)
        .drop("latest")
    )


def _compute_cutoffs(
    stats_df: DataFrame, parsed_df: DataFrame, grace_days: int
) -> DataFrame:
    valid_departure = F.when(
        F.col("departure") <= F.col("received_at"), F.col("departure")
    )
    departures_df = stats_df.select("batch_no", "latest").union(
        parsed_df.select("batch_no", valid_departure)
    )
    deliveries_df = departures_df.groupBy("batch_no").agg(
        format_iso_timestamp(F.max("latest")).alias("latest")
    )
    return with_preceding_max(
        deliveries_df.orderBy("batch_no"), "latest", "reported"
    ).selectExpr(
        "batch_no",
        "CAST(latest AS timestamp_ntz) AS latest",
        f"CAST(reported AS timestamp_ntz) - INTERVAL {grace_days:d} DAYS AS cutoff",
    )


def _classify_lateness() -> Column:
    departure = F.col("departure")
    return (
        F.when(F.isnull(departure), "undated")
        .when(departure > F.col("received_at"), "future")
        .when(departure < F.col("cutoff"), "late")
        .otherwise("timely")
    )


def _aggregate_delivery_stats(
    stats_df: DataFrame, classified_df: DataFrame
) -> DataFrame:
    indicator_exprs = [
        f"bigint(verdict = '{status}') AS {status}" for status in LATENESS_STATUSES
    ]
    combined_df = union_all(
        [
            stats_df,
            classified_df.selectExpr("batch_no", "latest", "cutoff", *indicator_exprs),
        ]
    )
    return combined_df.groupBy("batch_no").agg(
        F.max("latest").alias("latest"),
        F.max("cutoff").alias("cutoff"),
        *[F.sum(status).alias(status) for status in LATENESS_STATUSES],
    )
