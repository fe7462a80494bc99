"""Move old facts from a live warehouse into an archive that can be queried independently."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.concurrency import run_in_parallel
from starwright.errors import DataQualityError
from starwright.operators.reshaping import union_all
from starwright.plans.integrity import count_orphans, unpivot_foreign_keys
from starwright.plans.star import Label, Table
from starwright.plans.warehouse import Warehouse
from starwright.sources import filesystem
from starwright.sources.scratch import staging_area

_ROW_KEY = ("table_name", "stored_id")


def archive_facts(
    live: Warehouse, archive: Warehouse, age_label: Label, cutoff: int
) -> tuple[Warehouse, Warehouse]:
    """Archive facts whose ``age_label`` is below the cutoff, and return the updated live and archive warehouses.

    A dimension member stays live only if a live fact references it. It is archived if a moved fact references it,
    or if no fact does. Ids are preserved, and later loads continue from the live warehouse's last ids. The archive
    is committed first and skips ids it already has, so an interrupted or completed run is safe to repeat.
    """
    star, spark = live.star, live.spark
    if filesystem.qualify_path(spark, live.store.location) == filesystem.qualify_path(
        spark, archive.store.location
    ):
        raise ValueError("The archive needs a location of its own")
    last_ids = live.last_ids()
    live_revision = live.store.revise()
    archive_revision = archive.store.revise()

    with staging_area(spark) as stage:
        is_old = F.coalesce(F.col("_age") < cutoff, F.lit(False))
        facts = stage(
            live.facts(_age=age_label).withColumns({"_goes": is_old, "_stays": ~is_old})
        )
        foreign_keys = [
            unpivot_foreign_keys(star, facts.filter(flag)).withColumn(flag, F.lit(True))
            for flag in ("_goes", "_stays")
        ]
        by_member = (
            union_all(foreign_keys).dropna(subset="id").groupBy("table_no", "id")
        )
        member_flags = stage(
            by_member.agg(
                F.bool_or("_goes").alias("_goes"), F.bool_or("_stays").alias("_stays")
            )
        )

        def split_table(table: Table, df: DataFrame) -> None:
            to_archive = df.filter("_goes OR _stays IS NULL").join(
                archive.read(table), table.id, "left_anti"
            )
            archive_revision.append(
                table.name, table.conform(to_archive), star.partition_column(table)
            )
            live_revision.replace(
                table.name,
                table.conform(df.filter("_stays")),
                star.partition_column(table),
            )

        flagged_tables = {star.traced_fact: facts}
        for table_no, dimension in enumerate(star.dimensions):
            dimension_flags = member_flags.filter(
                F.col("table_no") == table_no
            ).withColumnRenamed("id", dimension.id)
            flagged_tables[dimension] = live.read(dimension).join(
                dimension_flags, dimension.id, "left"
            )
        run_in_parallel(
            spark,
            [partial(split_table, table, df) for table, df in flagged_tables.items()],
        )

        audits = [
            (live, None),
            (Warehouse(star, live_revision), None),
            (Warehouse(star, archive_revision), facts.filter("_goes")),
        ]
        orphans_before, *orphans_after = run_in_parallel(
            spark, [partial(count_orphans, *audit) for audit in audits]
        )
    if sum(orphans_after) > orphans_before:
        raise DataQualityError(
            f"Archiving would leave {sum(orphans_after) - orphans_before} more ids without a member"
        )
    updated_archive = Warehouse(star, archive_revision.commit())
    return Warehouse(star, live_revision.commit(last_ids=last_ids)), updated_archive


def locate_rows(live: Warehouse, archive: Warehouse) -> DataFrame:
    """Return ``in_live`` and ``in_archive`` flags for each ``table_name`` and ``stored_id``."""
    row_locations = union_all(
        warehouse.read(table)
        .select(F.lit(table.name), table.id, F.lit(is_live))
        .toDF(*_ROW_KEY, "live")
        for warehouse, is_live in ((live, True), (archive, False))
        for table in live.star.tables
    )
    location_flags = [
        F.bool_or("live").alias("in_live"),
        F.bool_or(~F.col("live")).alias("in_archive"),
    ]
    return row_locations.groupBy(*_ROW_KEY).agg(*location_flags)
