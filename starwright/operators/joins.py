"""Skew-resistant lookup joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A lookup
table is often the result of an aggregation on the join key itself, so hot keys are salted here.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import takewhile
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.concurrency import run_in_parallel
from starwright.operators.bitmaps import has_repeats
from starwright.operators.reshaping import union_all
from starwright.sources.scratch import Stage, materialize
from starwright.sources.tables import estimate_size_bytes

# The sample is only used to detect hot keys; it never affects the join result.
_HOT_KEY_SAMPLE_FRACTION = 0.01
# Keys sampled fewer times than this are too rare to need salting, regardless of their share.
_MIN_SAMPLE_COUNT = 3
# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8
# Assumed minimum size of a stored key-value pair, which bounds the number of broadcast keys.
_MIN_ENTRY_BYTES = 4


class Lookup(NamedTuple):
    """A table to join on ``keys``, which have the same names and types on both sides. Null keys never match."""

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"

    @property
    def values(self) -> list[str]:
        """The table's non-key columns."""
        return [column for column in self.table.columns if column not in self.keys]


def look_up(
    df: DataFrame, lookups: Iterable[Lookup], spread_by: Sequence[str]
) -> DataFrame:
    """Join each lookup to ``df``.

    Tables within the session's broadcast threshold are broadcast. For larger tables, hot keys are
    salted with a hash of the ``spread_by`` columns, which should distinguish rows that share a key.
    """
    lookups = list(lookups)
    key_hashes = {
        index: F.xxhash64(F.lit(index), *lookup.keys)
        for index, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.table)
    }
    salt_counts = (
        _estimate_salt_counts(df, list(key_hashes.values())) if key_hashes else {}
    )
    for index, lookup in enumerate(lookups):
        if index in key_hashes:
            df = _salted_join(df, lookup, key_hashes[index], salt_counts, spread_by)
        else:
            df = df.join(F.broadcast(lookup.table), list(lookup.keys), lookup.how)
    return df


def look_up_by_row_id(
    df: DataFrame,
    lookups: Iterable[Lookup],
    row_id: str,
    columns: Sequence[str],
    stage: Stage | None = None,
) -> DataFrame:
    """Return the given columns of :func:`look_up`, for left lookups whose tables have unique keys.

    Chained joins shuffle and sort the full rows once per large table. Here only the join keys and ``row_id`` are
    joined to those tables, and the matches are merged back in one shuffle. That shuffle range-partitions by ``row_id``,
    so sorting by it needs no further shuffle. ``df`` is read several times, by column: stage it if it is expensive.

    If ``df`` references few keys of a large table, that subset is materialized with ``stage`` and broadcast instead.
    Falls back to chained joins if ``row_id`` is not unique.
    """
    required_lookups = [
        lookup for lookup in lookups if set(lookup.values) & set(columns)
    ]
    lookups = _prune_lookups(
        df, required_lookups, stage or partial(materialize, purpose="named-keys")
    )
    pre_shuffle = list(
        takewhile(lambda lookup: fits_broadcast(lookup.table), required_lookups)
    )
    large_lookups = []
    post_shuffle = []
    for lookup in lookups[len(pre_shuffle) :]:
        if not fits_broadcast(lookup.table):
            large_lookups.append(lookup)
        elif _is_id_lookup(lookup) and set(lookup.keys) <= set(df.columns):
            pre_shuffle.append(lookup)
        else:
            post_shuffle.append(lookup)
    if len(large_lookups) < 2 or has_repeats(df, row_id):
        return look_up(df, lookups, [row_id]).select(*columns)

    base_df = look_up(df, pre_shuffle, [row_id])
    required_columns = {
        *columns,
        *(key for lookup in post_shuffle for key in lookup.keys),
    }
    payload_columns = [
        column
        for column in base_df.columns
        if column in required_columns and column != row_id
    ]
    # Pack the payload into one struct so its columns take no space in the lookup matches unioned with it.
    parts = [base_df.select(row_id, F.struct(*payload_columns).alias("_row"))]
    parts += [
        _find_lookup_matches(df, group, row_id)
        for group in _group_by_table(large_lookups)
    ]
    merge_columns = [
        "_row",
        *(
            column
            for lookup in large_lookups
            for column in lookup.values
            if column in required_columns
        ),
    ]
    by_row_id = (
        union_all(parts)
        .select(row_id, *merge_columns)
        .repartitionByRange(row_id)
        .groupBy(row_id)
    )
    merged_df = by_row_id.agg(
        *[F.first(column, ignorenulls=True).alias(column) for column in merge_columns]
    )
    return look_up(
        merged_df.filter(F.isnotnull("_row")).select("*", "_row.*"),
        post_shuffle,
        [row_id],
    ).select(*columns)


def _prune_lookups(
    df: DataFrame, lookups: Sequence[Lookup], stage: Stage
) -> list[Lookup]:
    """Filter each large table to the keys in ``df`` if the result is estimated to be small enough to broadcast."""
    threshold = _get_broadcast_threshold(df)
    large_lookups = {
        index: lookup
        for index, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.table)
    }
    if not large_lookups or threshold <= 0:
        return list(lookups)

    def prune(lookup: Lookup, key_count: int) -> Lookup:
        table, keys = lookup.table, list(lookup.keys)
        if (
            key_count * _MIN_ENTRY_BYTES > threshold
            or key_count * estimate_size_bytes(table) > threshold * table.count()
        ):
            return lookup
        return lookup._replace(
            table=stage(
                table.join(F.broadcast(df.select(*keys).distinct()), keys, "left_semi")
            )
        )

    key_counts = df.agg(
        *[
            F.approx_count_distinct(F.xxhash64(*lookup.keys))
            for lookup in large_lookups.values()
        ]
    ).first()
    tasks = [
        partial(prune, lookup, key_count)
        for lookup, key_count in zip(large_lookups.values(), key_counts)
    ]
    pruned = dict(zip(large_lookups, run_in_parallel(df.sparkSession, tasks)))
    return [pruned.get(index, lookup) for index, lookup in enumerate(lookups)]


def _is_id_lookup(lookup: Lookup) -> bool:
    """Return whether the only value column is a bigint, which costs no more to shuffle than the key."""
    return [
        sql_type
        for column, sql_type in lookup.table.dtypes
        if column not in lookup.keys
    ] == ["bigint"]


def _group_by_table(lookups: Iterable[Lookup]) -> list[list[Lookup]]:
    """Group lookups that use the same table under different column names."""
    groups = []
    for lookup in lookups:
        lookup = lookup._replace(
            table=lookup.table.select(*lookup.keys, *lookup.values)
        )
        for group in groups:
            if len(group[0].keys) == len(lookup.keys) and group[0].table.sameSemantics(
                lookup.table
            ):
                group.append(lookup)
                break
        else:
            groups.append([lookup])
    return groups


def _find_lookup_matches(
    df: DataFrame, lookups: Sequence[Lookup], row_id: str
) -> DataFrame:
    """Join a shared table once, returning a row per matched input row and lookup. Other lookups' values are null."""
    table, keys, _ = lookups[0]
    if len(lookups) == 1 and list(keys) == [row_id]:
        return table.dropna(subset=row_id)
    key_structs = [
        F.struct(
            F.lit(index).alias("_use"),
            *[
                F.col(source_key).alias(key)
                for source_key, key in zip(lookup.keys, keys)
            ],
        )
        for index, lookup in enumerate(lookups)
    ]
    probe_df = df.select(row_id, F.inline(F.array(*key_structs))).dropna(
        subset=list(keys)
    )
    values = [
        F.when(F.col("_use") == index, F.col(column)).alias(output_column)
        for index, lookup in enumerate(lookups)
        for output_column, column in zip(lookup.values, lookups[0].values)
    ]
    return look_up(probe_df, [Lookup(table, keys, "inner")], [row_id]).select(
        row_id, *values
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(table) <= _get_broadcast_threshold(table)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_salt_counts(
    df: DataFrame, key_hashes: Sequence[Column]
) -> dict[int, int]:
    """Estimate the salt count for each key, including null, that would fill at least half a shuffle partition.

    One pass covers all lookups. Salt counts scale with key frequency, so a table gains at most a few rows per partition.
    """
    num_partitions = get_shuffle_partitions(df)
    sample = df.select(F.array(*key_hashes).alias("hashes")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    hash_counts = (
        sample.select(F.explode("hashes").alias("hash")).rollup("hash").count()
    )
    frequent_hashes = hash_counts.filter(F.col("count") >= _MIN_SAMPLE_COUNT).orderBy(
        F.desc("count"), "hash"
    )
    counts = dict(frequent_hashes.take(2 * num_partitions * len(key_hashes) + 1))
    rows_per_partition = counts.pop(None, 0) / len(key_hashes) / num_partitions
    return {
        key_hash: ceil(_SALTS_PER_PARTITION * count / rows_per_partition)
        for key_hash, count in counts.items()
        if 2 * count >= rows_per_partition
    }


def _salted_join(
    df: DataFrame,
    lookup: Lookup,
    key_hash: Column,
    salt_counts: Mapping[int, int],
    spread_by: Sequence[str],
) -> DataFrame:
    if not salt_counts:
        return df.join(lookup.table, list(lookup.keys), lookup.how)
    salt_count_map = F.expr(
        f"map({', '.join(f'{hot_hash}L, {num_salts}' for hot_hash, num_salts in salt_counts.items())})"
    )
    num_salts = F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(
        1
    )
    # Derive the salt from the row so that a retried task sends it to the same partition.
    row_salt = F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
    replicated_table = lookup.table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.withColumn("_salt", row_salt)
        .join(replicated_table, [*lookup.keys, "_salt"], lookup.how)
        .drop("_salt")
    )
