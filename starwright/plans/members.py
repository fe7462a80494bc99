"""Extract dimension members from flat records and resolve natural keys to surrogate keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.grouping import mode_per_group
from starwright.operators.joins import Lookup, fits_broadcast, look_up_by_row_id
from starwright.operators.ordering import number_rows
from starwright.plans.star import Dimension, Label, Star
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import Stage, materialize


def _extract_member_occurrences(
    records: DataFrame, star: Star, dimension: Dimension, columns: list[str]
) -> DataFrame:
    """Return one row per record and dimension role, dropping rows with a null in the natural key."""
    role_structs = [
        F.struct(*[F.expr(f"{role.sources[column]} AS {column}") for column in columns])
        for role in star.roles_of(dimension)
    ]
    return records.select(F.inline(F.array(*role_structs))).dropna(
        subset=dimension.match_key
    )


def extract_members(records: DataFrame, star: Star, dimension: Dimension) -> DataFrame:
    """Return one row per complete natural key in the records, across all of the dimension's roles.

    Conflicting attributes are resolved to the most frequent combination. Keeping every combination
    would cause join fan-out in later lookups of that key.
    """
    occurrences = _extract_member_occurrences(
        records, star, dimension, [*dimension.match_key, *dimension.attributes]
    )
    if dimension.attributes:
        return mode_per_group(occurrences, dimension.match_key, dimension.attributes)
    return occurrences.distinct()


def build_key_map(
    warehouse: Warehouse,
    dimension: Dimension,
    records: DataFrame,
    stage: Stage,
    agg_func: Callable[[str], Column] = F.min,
) -> DataFrame:
    """Map stored match keys to one id each, covering at least the stored members that the records reference.

    ``agg_func`` aggregates the ids of a key duplicated by reloads. A large dimension is scanned once for
    all its roles, filtered to the range that the records span. For a small batch, a broadcast semi join
    also filters that scan to the referenced members, so the load avoids shuffling the whole dimension.
    """
    dimension_df = warehouse.read(dimension)
    id_agg = agg_func(dimension.id).alias(dimension.id)
    if fits_broadcast(keys := dimension.matchable(dimension_df)):
        return keys.groupBy(*dimension.match_key).agg(id_agg)
    source_keys = _extract_member_occurrences(
        records, warehouse.star, dimension, dimension.match_key
    )
    if column := dimension.ranged_by:
        bounds = source_keys.selectExpr(
            *[
                f"{bound}({dimension.derived[column]}) AS {bound}"
                for bound in ("min", "max")
            ]
        )
        lower_bound, upper_bound = bounds.selectExpr(
            "string(min)", "string(max)"
        ).first()
        keys = dimension.matchable(
            dimension_df.filter(F.col(column).between(lower_bound, upper_bound))
        )
    if fits_broadcast(records):
        keys = keys.join(
            F.broadcast(source_keys.distinct()), dimension.match_key, "left_semi"
        )
    return stage(keys.groupBy(*dimension.match_key).agg(id_agg))


def find_new_members(
    members: DataFrame, existing_members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose match key is not in ``existing_members``."""
    keys = existing_members.select(*dimension.match_key)
    # Reloads can store a key many times, so deduplicate before a shuffle join.
    return members.join(
        keys if fits_broadcast(keys) else keys.distinct(),
        dimension.match_key,
        "left_anti",
    )


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, last_id: int = 0
) -> DataFrame:
    """Assign ids from ``last_id + 1`` in natural-key order, so they are independent of input partitioning."""
    return number_rows(members.orderBy(*dimension.match_key), dimension.id, last_id)


def build_dimension_rows(
    members: DataFrame, dimension: Dimension, last_id: int = 0
) -> DataFrame:
    """Add surrogate keys and derived columns to the members and conform them to the dimension schema."""
    derived_columns = {
        column: F.expr(expression) for column, expression in dimension.derived.items()
    }
    return dimension.conform(
        assign_surrogate_keys(members, dimension, last_id).withColumns(derived_columns)
    )


def match_members(
    records: DataFrame,
    warehouse: Warehouse,
    record_id: str,
    agg_func: Callable[[str], Column] = F.min,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add each role's foreign key by looking up the record's natural key. Unmatched keys resolve to null.

    Each record yields exactly one row, even if reloads have duplicated a natural key.
    ``agg_func`` aggregates the ids of such duplicates to one value, the smallest by default.

    The records are materialized once, so pass only the data needed for the keys and the requested ``columns``.
    """
    records = materialize(records, "records")
    stage = partial(materialize, purpose="member-keys")
    key_maps = {
        dimension: build_key_map(warehouse, dimension, records, stage, agg_func)
        for dimension in warehouse.star.dimensions
    }
    return resolve_foreign_keys(records, warehouse.star, key_maps, record_id, columns)


def resolve_foreign_keys(
    records: DataFrame,
    star: Star,
    key_maps: Mapping[Dimension, DataFrame],
    record_id: str,
    columns: Sequence[str] | None = None,
    stage: Stage | None = None,
) -> DataFrame:
    """Add each role's foreign key using its dimension's key map from :func:`build_key_map`.

    Pass the required output ``columns`` to avoid shuffling the others.
    """
    all_join_keys, lookups = {}, []
    for dimension, key_map in key_maps.items():
        for role in star.roles_of(dimension):
            join_keys = {
                f"_{role.foreign_key}_{column}": F.expr(role.sources[column])
                for column in dimension.match_key
            }
            lookups.append(
                Lookup(key_map.toDF(*join_keys, role.foreign_key), list(join_keys))
            )
            all_join_keys |= join_keys
    # Join broadcastable dimensions first, so ids replace their string keys before any shuffle.
    lookups.sort(key=lambda lookup: not fits_broadcast(lookup.table))
    columns = columns or [
        *records.columns,
        *(value for lookup in lookups for value in lookup.values),
    ]
    return look_up_by_row_id(
        records.withColumns(all_join_keys), lookups, record_id, columns, stage
    )


def null_if_key_incomplete(label: Label) -> Column:
    """Return a key column's source value, or null if any part of the key is null, as it would be after a load."""
    sources = label.role.sources
    is_complete = " AND ".join(
        f"{sources[column]} IS NOT NULL" for column in label.role.dimension.match_key
    )
    return F.expr(f"IF({is_complete}, {sources[label.column]}, NULL)")
