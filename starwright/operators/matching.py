"""Record linkage: cluster records that match directly or transitively, without enumerating all pairs."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import Lookup, look_up
from starwright.operators.reshaping import union_all
from starwright.sources.scratch import checkpoint, staging_area


def hash_key(*columns: Column | str) -> Column:
    """Hash the non-null values of the columns into a fixed-size 128-bit key."""
    return F.struct(
        F.xxhash64(F.lit(1), *columns).alias("high"),
        F.xxhash64(F.lit(2), *columns).alias("low"),
    )


def one_edit_candidates(
    df: DataFrame, node_column: str, text_column: str, *blocking_columns: str
) -> DataFrame:
    """Drop rows that can't share any of their :func:`one_edit_keys`. Expects one row per node.

    A single edit preserves all characters of a string or all but one, and at least half of those lie on one side of it.
    Matching strings therefore share that prefix or suffix. Checking takes four keys per string, not two per character.
    """
    affix_hashes = [
        F.xxhash64(
            F.lit(side),
            preserved_length,
            take_affix(text_column, F.ceil(preserved_length / 2).cast("int")),
            *blocking_columns,
        )
        for preserved_length in (F.length(text_column), F.length(text_column) - 1)
        for side, take_affix in enumerate([F.left, F.right])
    ]
    affixes = df.select(node_column, F.explode(F.array(*affix_hashes)).alias("half"))
    unique_affixes = (
        affixes.groupBy("half")
        .agg(F.min(node_column).alias(node_column), F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    return df.join(
        unique_affixes.groupBy(node_column)
        .count()
        .filter(F.col("count") == len(affix_hashes)),
        node_column,
        "left_anti",
    )


def one_edit_keys(
    df: DataFrame, node_column: str, text_column: str, *blocking_columns: str
) -> DataFrame:
    """Return ``node`` and ``key`` rows where nodes in a block share a key iff their edit distance is at most 1.

    Each key hashes the string with a wildcard at one position, either between two characters or replacing
    one. Strings share the key when they differ only in what the wildcard matches: one character or none.
    """
    characters = F.array_append(
        F.regexp_extract_all(text_column, F.lit("(?s)."), 0), None
    ).alias("characters")
    tokenized = df.select(
        F.col(node_column).alias("node"),
        hash_key(F.lit(0), *blocking_columns).alias("context"),
        characters,
    )
    with_size = tokenized.repartition("node").withColumn("size", F.size("characters"))
    exploded = with_size.select(
        "node",
        "context",
        "size",
        F.posexplode("characters").alias("place", "character"),
    )

    # Running prefix and suffix hashes keep the cost linear in the string length.
    node_window = Window.partitionBy("node")
    position = F.col("place")
    prefix_window = node_window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_hash = F.xxhash64("character", position)
    reverse_hash = F.xxhash64("character", F.col("size") - position)
    suffix_hash = (
        F.bit_xor(reverse_hash)
        .over(node_window)
        .bitwiseXOR(F.coalesce(F.bit_xor(reverse_hash).over(prefix_window), F.lit(0)))
    )
    hashed = exploded.withColumns(
        {"before": F.bit_xor(forward_hash).over(prefix_window), "rest": suffix_hash}
    )
    suffix_variants = F.array(
        F.col("rest"),
        F.when(F.isnotnull("character"), F.col("rest").bitwiseXOR(reverse_hash)),
    )
    wildcards = hashed.withColumn("after", F.explode(suffix_variants)).dropna(
        subset="after"
    )
    return wildcards.select(
        "node", hash_key(position, "before", "after", "context").alias("key")
    )


def group_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected by shared keys, given rows of ``node`` and ``key``.

    Returns ``node`` and ``group``, which is an arbitrary node of that group. Nodes with no shared key
    are omitted. Each node is linked only to its key's smallest node, so the number of edges per key
    is linear rather than quadratic.
    """
    with staging_area(node_keys.sparkSession) as stage:
        node_keys = stage(node_keys)
        key_stats = (
            node_keys.groupBy("key")
            .agg(F.min("node"), F.max("node"), F.count("*"))
            .toDF("key", "other", "node", "n")
        )
        shared_keys = stage(key_stats.filter("node != other"))
        # Most shared keys have only two nodes, and the aggregation already yields that edge.
        large_group_lookup = Lookup(
            shared_keys.filter("n > 2").select("key", "other"), ["key"], "inner"
        )
        return connected_components(
            union_all([shared_keys, look_up(node_keys, [large_group_lookup], ["node"])])
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component (``group``) of each non-isolated ``node``, given undirected ``node``-``other`` edges.

    Each iteration contracts every node into its lowest-ranked neighbour under a pseudorandom order, shrinking the
    graph by a constant factor on average. The number of iterations is thus logarithmic in the longest path
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with staging_area(edges.sparkSession) as stage:
        contractions = []
        for iteration in count():
            edges = stage(_normalize_edges(edges))
            if edges.isEmpty():
                break
            leaders = stage(_select_leaders(edges, iteration))
            contractions.append(leaders)
            endpoint_lookups = [
                Lookup(leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint])
                for endpoint in ("node", "other")
            ]
            edges = look_up(edges, endpoint_lookups, ["node", "other"]).selectExpr(
                "new_node AS node", "new_other AS other"
            )

        components = contractions.pop() if contractions else edges.toDF("node", "group")
        for leaders in reversed(contractions):
            resolved = look_up(
                leaders,
                [Lookup(components.toDF("group", "final"), ["group"])],
                ["node"],
            )
            components = stage(
                resolved.select("node", F.coalesce("final", "group").alias("group"))
            )
        return checkpoint(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node in ``edges`` to the lowest-ranked node among itself and its neighbours."""

    def rank_node(node_column: str) -> Column:
        # Rank by node id in the first iteration, so a star centred on its smallest node collapses at once.
        return (
            F.xxhash64(node_column, F.lit(iteration))
            if iteration
            else F.col(node_column)
        )

    lower_endpoint = F.when(
        rank_node("node") < rank_node("other"), F.col("node")
    ).otherwise(F.col("other"))
    candidates = edges.select(
        lower_endpoint.alias("group"), F.explode(F.array("node", "other")).alias("node")
    )
    return candidates.groupBy("node").agg(
        F.min_by("group", rank_node("group")).alias("group")
    )


def summarize_groups(
    nodes: DataFrame, groups: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each ``node``. Ungrouped nodes are treated as singleton groups."""
    grouped = checkpoint(
        nodes.join(groups, "node", "left").withColumn(
            "group", F.coalesce("group", "node")
        )
    )
    return look_up(
        grouped,
        [Lookup(grouped.groupBy("group").agg(*aggregates), ["group"])],
        ["node"],
    ).drop("group")
