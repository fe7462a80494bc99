"""Detect, measure and repair warehouse integrity issues caused by unvalidated reloads."""

from functools import reduce
from operator import add, mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.cleaning import clean_columns
from starwright.flights.schema import (
    FACTS,
    FOREIGN_KEYS,
    KEY_SOURCE_COLUMNS,
    PRICE,
    Location,
    open_warehouse,
    read_tickets,
)
from starwright.plans.integrity import foreign_key_summary, key_summary, key_violations
from starwright.plans.maintenance import deduplicate_members
from starwright.plans.members import match_members
from starwright.sources.scratch import new_scratch_path
from starwright.sources.store import publish_tables


def check_unique_keys(
    spark: SparkSession, location: Location, output_path: str | None = None
) -> DataFrame:
    """Write every null or duplicate primary or natural key with its count, and return a summary per key."""
    warehouse = open_warehouse(spark, location)
    audit_store = publish_tables(
        spark,
        output_path or new_scratch_path(spark, "audit"),
        {"key_violations": key_violations(warehouse)},
    )
    return key_summary(warehouse, audit_store.read("key_violations"))


def find_key_violations(spark: SparkSession, location: Location) -> DataFrame:
    """Return each primary or natural key that is duplicated or contains a null, as a JSON array with its count."""
    return key_violations(open_warehouse(spark, location)).withColumn(
        "key_value", F.to_json("key_value")
    )


def check_foreign_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Count null, orphaned and valid references for each of the fact table's nine foreign keys."""
    return foreign_key_summary(open_warehouse(spark, location))


def check_null_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Count nulls (unmatched lookups) per foreign key. This check is fast because it reads no dimension tables."""
    facts_df = open_warehouse(spark, location).read(FACTS)
    null_counts_df = facts_df.selectExpr(
        *[f"count_if({key} IS NULL) AS {key}" for key in FOREIGN_KEYS]
    )
    return null_counts_df.unpivot([], list(FOREIGN_KEYS), "column_name", "null_facts")


def find_duplicate_facts(spark: SparkSession, location: Location) -> DataFrame:
    """Return each group of facts that differ only by id, with the revenue overstated by its duplicates."""
    facts_df = open_warehouse(spark, location).read(FACTS)
    grouped_df = facts_df.groupBy(*facts_df.drop(FACTS.id).columns).agg(
        F.min(FACTS.id).alias("first_id"),
        F.max(FACTS.id).alias("last_id"),
        F.count("*").alias("copies"),
    )
    surplus_revenue = F.col(PRICE) * (F.col("copies") - 1)
    return grouped_df.filter("copies > 1").select(
        "first_id", "last_id", "copies", surplus_revenue.alias("surplus_revenue")
    )


def compute_lookup_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the join fan-out (facts per source ticket) that duplicate natural keys would cause in lookups.

    The fan-out is the product of the match counts, so the expanded rows are never materialized.
    """
    tickets_df = clean_columns(read_tickets(spark, folder)).select(
        "row_id", *KEY_SOURCE_COLUMNS, PRICE
    )
    match_counts_df = match_members(
        tickets_df,
        open_warehouse(spark, folder),
        "row_id",
        F.count,
        [*FOREIGN_KEYS, PRICE],
    )
    fanout = reduce(mul, [F.coalesce(key, F.lit(1)) for key in FOREIGN_KEYS]).alias(
        "fanout"
    )
    grouped_df = match_counts_df.groupBy(fanout).agg(
        F.count("*").alias("tickets"), F.sum(PRICE).alias("revenue")
    )
    return grouped_df.selectExpr(
        "fanout",
        "tickets",
        "tickets * fanout AS facts",
        "revenue",
        "revenue * fanout AS inflated_revenue",
    )


def deduplicate_dimension_members(
    spark: SparkSession, location: Location, output_path: str | None = None
) -> DataFrame:
    """Write a warehouse with one member per natural key, and return each fact's foreign keys and how many changed."""
    original_warehouse = open_warehouse(spark, location)
    repaired_warehouse = deduplicate_members(
        original_warehouse, output_path or new_scratch_path(spark, "warehouse")
    )
    original_keys_df = original_warehouse.read(FACTS).select(
        FACTS.id, F.struct(*FOREIGN_KEYS).alias("earlier")
    )
    changed_count = reduce(
        add, [F.expr(f"int(NOT {key} <=> earlier.{key})") for key in FOREIGN_KEYS]
    )
    return (
        repaired_warehouse.read(FACTS)
        .join(original_keys_df, FACTS.id)
        .select(FACTS.id, *FOREIGN_KEYS, changed_count.alias("ids_changed"))
    )
