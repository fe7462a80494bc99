"""Star schema for job postings, with one fact table and six dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_in_parallel
from starwright.functions.totals import checksum
from starwright.operators.ordering import number_stored_rows
from starwright.plans.loading import StarLoad
from starwright.plans.star import Dimension, Role, Star, Table
from starwright.plans.warehouse import Warehouse
from starwright.postings.cleaning import NUMERIC_COLUMNS, read_cleaned_postings
from starwright.sources.scratch import new_scratch_path, staging_area


def _make_role(name: str, **key: str) -> Role:
    """Create a role for a key-only dimension whose natural key columns are named as in the cleaned postings."""
    dimension = Dimension(
        f"dim_{name}", {f"{name}_id": "bigint", **key}, key=tuple(key)
    )
    return Role(dimension.id, dimension, {column: column for column in key})


INDUSTRY = _make_role("industry", industry="string")
LOCATION = _make_role("location", country="string", city="string", region="string")
JOB_TITLE = _make_role("job_title", job_title="string")
SENIORITY = _make_role("seniority", seniority="string")
COMPANY = _make_role("company", company="string", company_size="string")
DATE = _make_role("date", year="int")
ROLES = (INDUSTRY, LOCATION, JOB_TITLE, SENIORITY, COMPANY, DATE)

LABELS = {column: role[column] for role in ROLES for column in role.sources}
FACT_VALUES = {
    **dict.fromkeys(NUMERIC_COLUMNS, "double"),
    "reskilling_required": "boolean",
}
FACTS = Table(
    "fact_jobs",
    {
        "fact_id": "bigint",
        "job_id": "string",
        **{role.foreign_key: "bigint" for role in ROLES},
        **FACT_VALUES,
    },
)
POSTING_STAR = Star(FACTS, ROLES, measures=NUMERIC_COLUMNS)


def open_star(
    spark: SparkSession, location: str, *, allow_new: bool = False
) -> Warehouse:
    """Open the postings warehouse at ``location``."""
    return Warehouse.open(spark, location, POSTING_STAR, allow_new=allow_new)


def load_postings(postings: DataFrame, location: str) -> Warehouse:
    """Replace the warehouse contents at ``location`` with the cleaned postings, one fact row per posting."""
    return _append_delivery(
        open_star(postings.sparkSession, location, allow_new=True).emptied(), postings
    )


def append_postings(
    postings: DataFrame, location: str, delivery: str | None = None
) -> Warehouse:
    """Append cleaned postings to the warehouse, creating it if needed. Existing rows and ids are preserved.

    Previously loaded deliveries are skipped. A delivery is identified by name or, if unnamed, by its
    row count and checksum.
    """
    return _append_delivery(
        open_star(postings.sparkSession, location, allow_new=True), postings, delivery
    )


def _append_delivery(
    warehouse: Warehouse, postings: DataFrame, delivery_name: str | None = None
) -> Warehouse:
    with staging_area(warehouse.spark) as stage:
        staged_df = stage(postings)
        loaded_deliveries = warehouse.store.progress.get("deliveries", [])
        row_count, content_checksum = staged_df.agg(
            F.count("*"), checksum(*staged_df.columns)
        ).first()
        delivery = (
            delivery_name or f"{row_count} postings with checksum {content_checksum}"
        )
        if delivery in loaded_deliveries:
            return warehouse
        load = StarLoad(warehouse, stage)
        assign_fact_ids = partial(
            number_stored_rows, staged_df, FACTS.id, warehouse.last_id(FACTS)
        )
        facts_df, _ = run_in_parallel(
            warehouse.spark, [assign_fact_ids, partial(load.add_members, staged_df)]
        )
        load.add_facts(facts_df, FACTS.id)
    return load.commit(
        expected_facts=row_count, deliveries=[*loaded_deliveries, delivery]
    )


def build_star(
    spark: SparkSession, folder: str, location: str | None = None
) -> Warehouse:
    """Clean the postings in ``folder`` and load them into the star schema."""
    return load_postings(
        read_cleaned_postings(spark, folder),
        location or new_scratch_path(spark, "postings"),
    )


def star_postings(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build the star schema and return every fact row joined to its dimension attributes.

    Dimension rows with an incomplete key aren't stored, so a posting with no city also has a null country and region.
    """
    return (
        build_star(spark, folder, location)
        .facts(**LABELS)
        .select("job_id", *LABELS, *FACT_VALUES)
    )
