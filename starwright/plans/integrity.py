"""Key constraint checks, implemented as queries because Parquet does not enforce constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.bitmaps import bitmap_of, word_of
from starwright.operators.reshaping import union_all
from starwright.plans.star import Dimension, Star, Table
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import checkpoint
from starwright.sources.tables import create_literal_df


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` per ``table_name`` without reading any columns. Empty tables report 0."""
    tables = warehouse.star.tables
    table_dfs = [
        warehouse.read(table).selectExpr(f"'{table.name}' AS table_name", "1 AS one")
        for table in tables
    ]
    names = create_literal_df(
        warehouse.spark,
        [{"table_name": table.name} for table in tables],
        "table_name string",
    )
    return (
        union_all([*table_dfs, names])
        .groupBy("table_name")
        .agg(F.count("one").alias("row_count"))
    )


def _get_key_columns(table: Table) -> dict[str, tuple[str, ...]]:
    return {
        "primary": (table.id,),
        **({"natural": table.key} if isinstance(table, Dimension) else {}),
    }


def key_violations(warehouse: Warehouse) -> DataFrame:
    """Return each primary or natural ``key_value`` that is duplicated or contains a null, with its ``occurrences``."""
    keys = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{kind}' AS key_kind",
            f"array({', '.join(f'CAST({column} AS STRING)' for column in key_columns)}) AS key_value",
        )
        for table in warehouse.star.tables
        for kind, key_columns in _get_key_columns(table).items()
    )
    key_counts = keys.groupBy("table_name", "key_kind", "key_value").agg(
        F.count("*").alias("occurrences")
    )
    flagged_keys = key_counts.withColumn("has_null", F.exists("key_value", F.isnull))
    return flagged_keys.filter("has_null OR occurrences > 1")


def key_summary(warehouse: Warehouse, violations: DataFrame) -> DataFrame:
    """Summarize the warehouse's :func:`key_violations` as one pass/fail row per table and key type."""
    tables = warehouse.star.tables
    checks = [
        {"table_name": table.name, "key_kind": kind}
        for table in tables
        for kind in _get_key_columns(table)
    ]
    results = union_all(
        [
            violations,
            create_literal_df(
                warehouse.spark, checks, "table_name string, key_kind string"
            ),
        ]
    )
    has_null = F.col("has_null")
    occurrences = F.col("occurrences")
    metrics = results.groupBy("table_name", "key_kind").agg(
        F.sum(F.when(has_null, occurrences).otherwise(0)).alias("null_rows"),
        F.count_if(~has_null).alias("repeated_keys"),
        F.sum(F.when(~has_null, occurrences - 1).otherwise(0)).alias("surplus_rows"),
        (F.count(occurrences) == 0).alias("passed"),
    )
    return metrics.join(row_counts(warehouse), "table_name").select(
        "table_name",
        "key_kind",
        "row_count",
        "null_rows",
        "repeated_keys",
        "surplus_rows",
        "passed",
    )


def unpivot_foreign_keys(star: Star, facts: DataFrame) -> DataFrame:
    """Unpivot the foreign keys to one ``id`` per fact and role, with the role and table indexes in ``star``."""
    table_indexes = F.lit([star.tables.index(role.dimension) for role in star.roles])
    fk_values = facts.select(
        F.posexplode(F.array(*[role.foreign_key for role in star.roles])).alias(
            "role_no", "id"
        )
    )
    return fk_values.withColumn("table_no", F.get(table_indexes, "role_no"))


def _stored_ids(star: Star, table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"{star.tables.index(table)} AS table_no", f"{table.id} AS id", "1 AS stored"
    )


def foreign_key_summary(
    warehouse: Warehouse, facts: DataFrame | None = None
) -> DataFrame:
    """Count null, orphaned and resolved references per foreign key. ``facts`` defaults to the stored fact table."""
    star = warehouse.star
    facts = warehouse.read(star.fact) if facts is None else facts
    counts = (
        unpivot_foreign_keys(star, facts).groupBy("table_no", "id", "role_no").count()
    )
    zero_counts = [{"role_no": index, "count": 0} for index in range(len(star.roles))]
    members = union_all(
        _stored_ids(star, dimension, warehouse.read(dimension))
        for dimension in star.dimensions
    )
    references = counts.join(members.distinct(), ["table_no", "id"], "left")
    references = union_all(
        [
            references,
            create_literal_df(
                warehouse.spark, zero_counts, "role_no int, count bigint"
            ),
        ]
    )
    column_name = F.get(
        F.lit([role.foreign_key for role in star.roles]), "role_no"
    ).alias("column_name")
    return references.groupBy(column_name).agg(
        F.expr("sum(IF(id IS NULL, count, 0)) AS null_facts"),
        F.expr("sum(IF(id IS NOT NULL AND stored IS NULL, count, 0)) AS orphan_facts"),
        F.expr("count_if(id IS NOT NULL AND stored IS NULL) AS orphan_ids"),
        F.expr("sum(IF(stored IS NOT NULL, count, 0)) AS resolved_facts"),
    )


def count_orphans(warehouse: Warehouse, facts: DataFrame | None = None) -> int:
    """Count all non-null foreign key values with no dimension row. ``facts`` defaults to the stored fact table."""
    if not _has_orphans(
        warehouse, warehouse.read(warehouse.star.fact) if facts is None else facts
    ):
        return 0
    return sum(
        row.orphan_facts for row in foreign_key_summary(warehouse, facts).collect()
    )


def _has_orphans(warehouse: Warehouse, facts: DataFrame) -> bool:
    """Run an exact check for orphaned foreign keys, packing adjacent ids into 64-bit bitmaps to shrink the shuffle."""
    star = warehouse.star
    members = [
        _stored_ids(star, dimension, warehouse.read(dimension))
        for dimension in star.dimensions
    ]
    key_rows = union_all([*members, unpivot_foreign_keys(star, facts)]).dropna(
        subset="id"
    )
    bits = key_rows.selectExpr(
        "table_no",
        "stored",
        "shiftright(id, 6) AS word",
        "shiftleft(1L, int(id & 63)) AS bit",
    )
    unmatched = F.expr(
        "bit_or(IF(stored IS NULL, bit, 0)) & ~bit_or(IF(stored IS NULL, 0, bit)) AS unmatched"
    )
    return (
        not bits.groupBy("table_no", "word")
        .agg(unmatched)
        .filter("unmatched != 0")
        .isEmpty()
    )


def audit_load(
    star: Star, table_dfs: Mapping[Table, DataFrame], last_ids: Mapping[str, int]
) -> DataFrame:
    """Return per-table audit metrics for a load, given the maximum ids before it.

    ``table_dfs`` must include each table's new rows and the members referenced by the new facts. The result has
    row counts, ``repeated_ids``, and the number of foreign keys in the new facts that reference new members
    (``new_references``) or missing ones (``orphans``). A single bitmap shuffle checks all keys; the per-id
    aggregation runs only if that finds violations.
    """
    fk_values = unpivot_foreign_keys(
        star,
        table_dfs[star.fact].filter(F.col(star.fact.id) > last_ids[star.fact.name]),
    )
    all_tables = create_literal_df(
        fk_values.sparkSession,
        [{"table_no": i} for i in range(len(star.tables))],
        "table_no int",
    )
    key_rows = union_all(
        [
            *(_stored_ids(star, table, table_dfs[table]) for table in star.tables),
            fk_values,
            all_tables,
        ]
    )
    names = [table.name for table in star.tables]
    key_rows = key_rows.withColumn(
        "is_new",
        F.col("id") > F.get(F.lit([last_ids[name] for name in names]), "table_no"),
    )

    audit_df = checkpoint(_aggregate_key_checks(key_rows, names, word_of("id")))
    if audit_df.filter("repeated_ids > 0 OR orphans > 0").isEmpty():
        return audit_df
    return _aggregate_key_checks(key_rows, names, F.col("id"))


def _aggregate_key_checks(
    key_rows: DataFrame, table_names: list[str], group_key: Column
) -> DataFrame:
    """Aggregate key checks by bitmap word or by id. Both detect all violations, but only per-id counts are exact."""
    groups = key_rows.groupBy("table_no", group_key).agg(
        F.count("stored").alias("stored"),
        F.count("role_no").alias("uses"),
        F.expr("count(IF(is_new, stored, NULL)) AS added"),
        F.expr("count(IF(is_new, role_no, NULL)) AS new_uses"),
        F.expr("max(IF(stored > 0, id, NULL)) AS max_id"),
        bitmap_of("id", F.isnotnull("stored")).alias("stored_ids"),
        bitmap_of("id", F.isnotnull("role_no")).alias("used_ids"),
    )
    return groups.groupBy(
        F.get(F.lit(table_names), "table_no").alias("table_name")
    ).agg(
        F.expr("sum(stored - added) AS rows_before"),
        F.expr("sum(added) AS rows_added"),
        F.expr("max(max_id) AS max_id"),
        F.expr("sum(new_uses) AS new_references"),
        F.expr("count_if(stored > bit_count(stored_ids)) AS repeated_ids"),
        F.expr("sum(IF((used_ids & ~stored_ids) != 0, uses, 0)) AS orphans"),
    )
