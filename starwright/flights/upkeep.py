"""Post-load maintenance for the flight warehouse: correcting departures and archiving past years."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_in_parallel
from starwright.errors import DataQualityError
from starwright.flights.listings import traced_tickets
from starwright.flights.loading import build_warehouse
from starwright.flights.schema import (
    DATE_ROLES,
    DEPARTURE,
    FACTS,
    FLIGHT_STAR,
    PRICE,
    TIMES,
    Location,
    open_warehouse,
)
from starwright.flights.ticket_audits import find_swapped_departures
from starwright.operators.joins import Lookup
from starwright.plans.archiving import archive_facts, locate_rows
from starwright.plans.integrity import count_orphans
from starwright.plans.loading import StarLoad
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import new_scratch_path, staging_area

CORRECTION_SCHEMA = "row_id bigint, likely_departure timestamp_ntz"


def correct_departures(
    spark: SparkSession, location: Location, corrections_df: DataFrame
) -> Warehouse:
    """Update the departure key of each ``row_id`` to match ``likely_departure``, inserting time members as needed.

    All other data, including ids, is preserved. Corrections with no matching fact or a null timestamp are ignored.
    If a ticket has several corrections, the earliest timestamp is used. Nothing is committed if no fact would change.
    """
    warehouse = open_warehouse(spark, location)
    departure_key = DEPARTURE.foreign_key
    period = FLIGHT_STAR.period
    truncated_departure = F.expr(
        "CAST(left(string(min(likely_departure)), 19) AS timestamp_ntz) AS departure_datetime"
    )
    deduplicated_df = corrections_df.groupBy("row_id").agg(truncated_departure).dropna()
    with staging_area(spark) as stage:
        matched_df = stage(
            warehouse.facts()
            .select(FACTS.id, "row_id", F.col(departure_key).alias("old_id"))
            .join(deduplicated_df, "row_id")
        )
        load = StarLoad(
            Warehouse(replace(FLIGHT_STAR, roles=(DEPARTURE,)), warehouse.store), stage
        )
        load.add_members(matched_df)
        remapped_df = load.resolve(matched_df, FACTS.id).filter(
            ~F.equal_null("old_id", departure_key)
        )
        changes_df = stage(
            remapped_df.selectExpr(
                FACTS.id, f"{departure_key} AS new_id", f"{period.source} AS new_period"
            )
        )
        if changes_df.isEmpty():
            return warehouse
        updates = {
            departure_key: F.coalesce("new_id", departure_key),
            period.column: F.coalesce("new_period", period.column),
        }
        facts_df = (
            warehouse.facts().join(changes_df, FACTS.id, "left").withColumns(updates)
        )
        load.revision.replace(
            FACTS.name, FLIGHT_STAR.traced_fact.conform(facts_df), period.column
        )

    versions = (warehouse, Warehouse(FLIGHT_STAR, load.revision))
    orphans_before, orphans_after = run_in_parallel(
        spark, [partial(count_orphans, version) for version in versions]
    )
    if orphans_after > orphans_before:
        raise DataQualityError(
            f"The corrections would leave {orphans_after - orphans_before} more ids without a member"
        )
    last_ids = warehouse.last_ids()
    last_ids[TIMES.name] = max(
        last_ids[TIMES.name], versions[1].read(TIMES).agg(F.max(TIMES.id)).first()[0]
    )
    return Warehouse(FLIGHT_STAR, load.revision.commit(last_ids=last_ids))


def load_and_correct_facts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the folder's tickets, correct departures with a swapped day and month, and return the facts.

    ``corrected`` flags updated facts, and ``new_member`` flags departures that were added to the time dimension.
    """
    original_warehouse = build_warehouse(spark, folder, location)
    departure_key = DEPARTURE.foreign_key
    corrected_warehouse = correct_departures(
        spark,
        original_warehouse,
        find_swapped_departures(spark, folder).filter("swapped"),
    )
    old_id_lookup = Lookup(
        original_warehouse.read(FACTS).select(
            FACTS.id, F.col(departure_key).alias("old_id")
        ),
        [FACTS.id],
    )
    output_columns = [FACTS.id, "row_id", PRICE, *DATE_ROLES]
    tickets_df = traced_tickets(
        corrected_warehouse, [*output_columns, departure_key, "old_id"], [old_id_lookup]
    )
    is_new = F.coalesce(
        F.col(departure_key) > original_warehouse.last_id(TIMES), F.lit(False)
    )
    return tickets_df.select(
        *output_columns,
        (~F.equal_null(departure_key, "old_id")).alias("corrected"),
        is_new.alias("new_member"),
    )


def archive_years(
    spark: SparkSession, live_location: Location, archive_path: str, cutoff_year: int
) -> tuple[Warehouse, Warehouse]:
    """Archive facts that depart before the cutoff year. Facts with no departure date stay in the live warehouse."""
    archive_warehouse = open_warehouse(spark, archive_path, allow_new=True)
    return archive_facts(
        open_warehouse(spark, live_location),
        archive_warehouse,
        DEPARTURE["anio"],
        cutoff_year,
    )


def archive_and_report_rows(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    cutoff_year: int = 2024,
) -> DataFrame:
    """Split a copy of the folder's warehouse into ``live`` and ``archive``, and report the location of each row."""
    output_path = output_path or new_scratch_path(spark, "archive")
    live_warehouse = open_warehouse(spark, folder).copy(f"{output_path}/live")
    return locate_rows(
        *archive_years(spark, live_warehouse, f"{output_path}/archive", cutoff_year)
    )
