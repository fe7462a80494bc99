"""Remove exact and near-duplicate lines across a corpus.

Lines are identified by hash, so exact duplicates are a single node from the start. The steps are:

1. MinHash LSH banding puts similar lines into the same bucket.
2. Buckets with the same minimum line hash, their *pivot*, are merged into a candidate group.
3. Candidate groups are split into bounded-size tiles, where pairs verified by exact Jaccard similarity become edges.
4. A distributed union-find computes connected components, and the first line of each component is kept.

In the first pass, the tiles of a large group share only the pivot. This merges a cluster of near-duplicates into
one component at linear cost. Only the lines outside that component are then compared with all other tiles.
"""

import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    pack_binary,
    find_run_boundaries,
    slice_text_batches,
    rebatch_by_group,
)
from starwright.llm.documents import deduplicate_by_document_key, document_key
from starwright.llm.minhash import MinHashConfig
from starwright.llm.union_find import LINK_SCHEMA, find_roots, union_edges, with_root
from starwright.operators.joins import Lookup, look_up, get_shuffle_partitions
from starwright.operators.ordering import top_per_group
from starwright.sources.scratch import (
    Stage,
    materialize,
    eager_shuffle_cleanup,
    staging_area,
)

_BAND_ENTRY_DTYPE = np.dtype([("bucket", "<i8"), ("line", "<i8")])
_ENTRIES_PER_SHARD = 1 << 20
_SIGNATURE_BYTES = 1 << 18
# Lines longer than this count as multiple lines when sizing tiles.
_MAX_TYPICAL_LINE_LENGTH = 2000


def remove_repeated_lines(
    documents: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    tile_lines: int = 256,
) -> DataFrame:
    """Remove the duplicate lines reported by :func:`find_repeated_lines` from each document.

    All documents and columns are preserved; ``text`` is updated, as is ``n_chars`` if present. A document whose
    lines are all removed gets an empty text, and a null text stays null. Rows with the same id and text are
    deduplicated.
    """
    removals = find_repeated_lines(documents, similarity, tile_lines)
    df = deduplicate_by_document_key(documents).join(removals, "document", "left")
    df = df.withColumn(
        "lines", F.when(F.isnotnull("numbers"), F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "numbers"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    df = df.select("row", F.coalesce(deduplicated_text, "row.text").alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    return df.select(row.alias("row")).select("row.*")


def find_repeated_lines(
    documents: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    tile_lines: int = 256,
) -> DataFrame:
    """Return each ``document`` key that has duplicate lines, with the 0-based line ``numbers`` to remove.

    Text is split on line feeds. Lines containing only ASCII whitespace are never reported. In each component of
    similar lines, every occurrence but the first is reported, ordering by ``doc_id`` (nulls last) and line number.
    ``tile_lines`` is the approximate number of lines compared per tile.
    """
    split_docs = documents.select(
        document_key().alias("document"), F.split("text", "\n").alias("lines")
    )
    lines = split_docs.select("document", F.posexplode("lines").alias("number", "text"))
    lines = lines.filter(F.ltrim("text", F.lit(string.whitespace)) != "")
    # The checksum guards against hash collisions, which do occur at the scale of a trillion lines.
    lines = lines.withColumns({"line": F.xxhash64("text"), "checksum": F.crc32("text")})

    with eager_shuffle_cleanup(documents.sparkSession), staging_area(
        documents.sparkSession
    ) as stage:
        occurrences = stage(
            lines.select(
                "line", "checksum", F.struct("document", "number").alias("place")
            )
        )
        groups = _find_candidate_groups(
            lines.select("line", "text"), occurrences.count(), similarity, stage
        )
        # Each task emits one copy of a line, so very frequent lines don't skew the join.
        unique_lines = top_per_group(
            lines.select("line", "checksum", "text"), ["line"], ["checksum"], 1, "copy"
        ).drop("copy")
        candidates = stage(
            unique_lines.join(groups, "line", "left_semi").withColumn(
                "length", F.length("text")
            )
        )
        roots = _find_verified_components(
            groups, candidates, similarity, tile_lines, stage
        ).withColumnRenamed("node", "line")

        line_roots = candidates.select("line", "checksum").join(roots, "line", "left")
        duplicates = _find_duplicate_occurrences(
            occurrences,
            line_roots.withColumn("root", F.coalesce("root", "line")),
            stage,
        )
        removals = (
            duplicates.select("place.*")
            .groupBy("document")
            .agg(F.collect_set("number").alias("numbers"))
        )
        return materialize(removals, "repeated-lines")


def _find_duplicate_occurrences(
    occurrences: DataFrame, roots: DataFrame, stage: Stage
) -> DataFrame:
    """Return all but the first occurrence in each component. A line without a root forms its own component."""
    line_key = ["line", "checksum"]
    component_key = ["root", "root_checksum"]
    exact_duplicates = (
        occurrences.groupBy(*line_key).count().filter("count > 1").drop("count")
    )
    component_columns = {
        "root": F.coalesce("root", "line"),
        "root_checksum": F.nvl2("root", F.lit(-1), "checksum"),
    }
    line_components = stage(
        exact_duplicates.join(roots, line_key, "full").withColumns(component_columns)
    )
    members = stage(
        look_up(occurrences, [Lookup(line_components, line_key, "inner")], ["place"])
    )
    first_occurrences = stage(
        members.groupBy(*component_key).agg(F.min("place").alias("first"))
    )
    return look_up(
        members, [Lookup(first_occurrences, component_key, "inner")], ["place"]
    ).filter("place != first")


def _find_candidate_groups(
    lines: DataFrame, line_count: int, similarity: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return the distinct (``pivot``, ``line``) pairs from LSH buckets that hold more than one line.

    Nearly all buckets hold a single line, so band entries are shuffled as packed arrays, sharded by bucket, and
    only colliding entries are expanded into rows.
    """
    shards = max(
        2 * get_shuffle_partitions(lines),
        ceil(line_count * similarity.bands / _ENTRIES_PER_SHARD),
    )
    packed_entries = lines.mapInArrow(
        partial(_shard_band_entries, similarity, shards), "shard long, entries binary"
    )
    collisions = stage(
        packed_entries.groupBy("shard").applyInArrow(
            _find_bucket_collisions, "bucket long, line long"
        )
    )
    pivots = stage(collisions.groupBy("bucket").agg(F.min("line").alias("pivot")))
    return stage(
        look_up(collisions, [Lookup(pivots, ["bucket"])], ["line"])
        .select("pivot", "line")
        .distinct()
    )


def _shard_band_entries(
    similarity: MinHashConfig, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's band entries into shards, salting hot buckets to avoid skew.

    Each bucket sends just one representative entry per batch to its unsalted shard. A bucket with several entries
    in the batch is a known collision, so they are all sent together to a shard chosen with a per-batch salt.
    """
    for batch in batches:
        line_ids, first_indices = np.unique(batch["line"].to_numpy(), return_index=True)
        chunks = slice_text_batches([batch.take(first_indices)], _SIGNATURE_BYTES)
        buckets = np.concatenate(
            [similarity.band_keys(chunk["text"].to_pylist()) for chunk in chunks]
        ).ravel()
        order = np.argsort(buckets)
        entries = np.empty(len(order), _BAND_ENTRY_DTYPE)
        entries["bucket"], entries["line"] = (
            buckets[order],
            line_ids[order // similarity.bands],
        )

        bounds = find_run_boundaries(entries["bucket"])
        bucket_sizes = np.diff(bounds)
        representatives = entries.take(bounds[:-1])
        collisions = entries[np.repeat(bucket_sizes > 1, bucket_sizes)]
        shard_ids = (
            np.concatenate(
                [representatives["bucket"], collisions["bucket"] ^ line_ids.sum()]
            )
            % shards
        )
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        bounds = find_run_boundaries(shard_ids[order])
        packed_entries = pack_binary(
            np.concatenate([representatives, collisions]).take(order), bounds
        )
        yield pa.record_batch(
            {"shard": shard_ids[order[bounds[:-1]]], "entries": packed_entries}
        )


def _find_bucket_collisions(parcels: pa.Table) -> pa.Table:
    """Return a shard's deduplicated entries from buckets that hold more than one distinct line."""
    entries = np.frombuffer(b"".join(parcels["entries"].to_pylist()), _BAND_ENTRY_DTYPE)
    entries = entries.take(np.argsort(entries["bucket"].copy()))
    bounds = find_run_boundaries(entries["bucket"])
    line_ids = entries["line"]
    collision_idx = np.flatnonzero(
        (entries["bucket"][1:] == entries["bucket"][:-1])
        & (line_ids[1:] != line_ids[:-1])
    )
    has_collision = np.zeros(len(bounds) - 1, bool)
    has_collision[np.searchsorted(bounds, collision_idx, "right") - 1] = True
    collisions = entries[np.repeat(has_collision, np.diff(bounds))]
    collisions = collisions.take(np.lexsort((collisions["line"], collisions["bucket"])))
    collisions = collisions.take(
        find_run_boundaries(collisions["bucket"], collisions["line"])[:-1]
    )
    return pa.table({name: collisions[name].copy() for name in _BAND_ENTRY_DTYPE.names})


def _find_verified_components(
    groups: DataFrame,
    candidates: DataFrame,
    similarity: MinHashConfig,
    tile_lines: int,
    stage: Stage,
) -> DataFrame:
    """Verify the line pairs in each candidate group and return the roots of the connected components."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        texts = look_up(
            tiles,
            [Lookup(candidates.select("line", "text"), ["line"], "inner")],
            ["tile"],
        )
        by_tile = texts.repartition("tile").sortWithinPartitions("tile")
        return by_tile.mapInArrow(partial(_verify_tiles, similarity), LINK_SCHEMA)

    def count_parts(weight: Column) -> Column:
        return F.ceil(weight / tile_lines)

    def assign_part(num_parts: Column | str) -> Column:
        return F.pmod(F.xxhash64("line"), num_parts)

    weight = F.least(
        F.ceil(F.col("length") / _MAX_TYPICAL_LINE_LENGTH), F.lit(ceil(tile_lines / 2))
    ).alias("weight")
    weighted = stage(groups.join(candidates.select("line", weight), "line"))
    group_sizes = weighted.groupBy("pivot").agg(
        count_parts(F.sum("weight")).alias("parts")
    )
    large_groups = stage(group_sizes.filter("parts > 1"))
    members = look_up(weighted, [Lookup(large_groups, ["pivot"])], ["line"]).fillna(
        1, "parts"
    )
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    is_pivot = F.col("line") == F.col("pivot")
    tiled = members.withColumn(
        "part",
        F.explode(F.when(is_pivot, all_parts).otherwise(F.array(assign_part("parts")))),
    )
    roots = find_roots(
        find_edges(tiled.select(F.xxhash64("pivot", "part").alias("tile"), "line")),
        stage,
    )
    if large_groups.isEmpty():
        return roots

    members = stage(
        with_root(members.filter("parts > 1").drop("parts"), roots, "line", ["pivot"])
    )
    components = members.groupBy("pivot", "root").agg(F.sum("weight").alias("weight"))
    splits = components.groupBy("pivot").agg(
        F.max_by("root", "weight").alias("crowd"),
        count_parts(F.max("weight")).alias("inner_parts"),
        count_parts(F.sum("weight") - F.max("weight")).alias("outer_parts"),
    )
    unresolved = look_up(
        members,
        [Lookup(stage(splits.filter("outer_parts > 0")), ["pivot"], "inner")],
        ["line"],
    )
    # Outer parts are numbered first and paired with every other part. Inner parts hold the largest component
    # (the "crowd" column), which is already connected, so they need not be paired with each other.
    num_outer = F.col("outer_parts")
    num_inner = F.col("inner_parts")
    is_inner = F.col("root") == F.col("crowd")
    part = F.when(is_inner, num_outer + assign_part(num_inner)).otherwise(
        assign_part(num_outer)
    )
    partners = F.explode(
        F.sequence(
            F.lit(0), F.when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
        )
    )
    part_pairs = unresolved.withColumn("partner", partners).filter(
        part != F.col("partner")
    )
    tile = F.xxhash64(
        "pivot", F.least(part, "partner"), F.greatest(part, "partner")
    ).alias("tile")
    return find_roots(
        roots.unionByName(find_edges(part_pairs.select(tile, "line"))), stage
    )


def _verify_tiles(
    similarity: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", 1):
        line_ids, pairs = batch["line"].to_numpy(), []
        for start, end in pairwise(
            find_run_boundaries(batch["tile"].to_numpy()).tolist()
        ):
            pairs.append(
                start
                + np.array(
                    similarity.similar_pairs(batch["text"][start:end].to_pylist())
                )
            )
        yield union_edges(*line_ids[np.hstack(pairs)])
