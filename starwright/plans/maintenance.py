"""Maintenance jobs that deduplicate and compact a warehouse while preserving the meaning of its facts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.concurrency import run_in_parallel
from starwright.errors import DataQualityError
from starwright.operators.joins import Lookup, look_up
from starwright.plans.integrity import count_orphans
from starwright.plans.star import Dimension, Table
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import staging_area


def find_duplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate member's id to its ``survivor``, the smallest id with the same natural key."""
    key_counts = members.groupBy(*dimension.key).agg(
        F.min(dimension.id).alias("survivor"), F.count("*").alias("copies")
    )
    duplicates = look_up(
        members,
        [Lookup(key_counts.filter("copies > 1"), dimension.key, "inner")],
        [dimension.id],
    )
    return duplicates.filter(F.col(dimension.id) != F.col("survivor")).select(
        dimension.id, "survivor"
    )


def deduplicate_members(warehouse: Warehouse, location: str) -> Warehouse:
    """Rewrite the warehouse with dimensions deduplicated by natural key and foreign keys remapped to the survivors.

    Reloading a file without checking for existing members inserts duplicates, which cause join fan-out
    in every lookup. Rows with a null key column are never merged, and orphaned foreign keys are left
    unchanged. ``location`` may be the warehouse's current location.
    """
    star, spark = warehouse.star, warehouse.spark
    revision = warehouse.copy(location).store.revise()

    with staging_area(spark) as stage:

        def deduplicate_dimension(dimension: Dimension) -> DataFrame:
            members = warehouse.read(dimension)
            duplicates = stage(find_duplicate_members(members, dimension))
            revision.replace(
                dimension.name, members.join(duplicates, dimension.id, "left_anti")
            )
            return duplicates

        id_maps = run_in_parallel(
            spark,
            [
                partial(deduplicate_dimension, dimension)
                for dimension in star.dimensions
            ],
        )
        facts = _remap_foreign_keys(warehouse, dict(zip(star.dimensions, id_maps)))
        revision.replace(star.fact.name, facts, star.partition_column(star.fact))

    versions = (warehouse, Warehouse(star, revision))
    orphans_before, orphans_after = run_in_parallel(
        spark, [partial(count_orphans, version) for version in versions]
    )
    if orphans_after > orphans_before:
        raise DataQualityError(
            f"Merging members would leave {orphans_after - orphans_before} more ids without a member"
        )
    return Warehouse(star, revision.commit(last_ids={}))


def _remap_foreign_keys(
    warehouse: Warehouse, id_maps: dict[Dimension, DataFrame]
) -> DataFrame:
    star = warehouse.star
    lookups, remapped_keys = [], {}
    for role in star.roles:
        key = role.foreign_key
        lookups.append(Lookup(id_maps[role.dimension].toDF(key, f"new_{key}"), [key]))
        remapped_keys[key] = F.coalesce(f"new_{key}", key)
    return star.traced_fact.conform(
        look_up(warehouse.facts(), lookups, [star.fact.id]).withColumns(remapped_keys)
    )


def compact(warehouse: Warehouse) -> Warehouse:
    """Compact the small files left by incremental loads, rewriting each table into one folder sorted by id."""
    star = warehouse.star
    revision = warehouse.store.revise()

    def compact_table(table: Table) -> None:
        revision.replace(
            table.name,
            warehouse.read(table).orderBy(table.id),
            star.partition_column(table),
        )

    run_in_parallel(
        warehouse.spark,
        [
            partial(compact_table, table)
            for table in (*star.dimensions, star.traced_fact)
        ],
    )
    return Warehouse(star, revision.commit())
