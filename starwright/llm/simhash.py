"""Near-duplicate document detection with SimHash.

Exact duplicates share a fingerprint and are compared once. Two fingerprints within Hamming distance ``radius``
match in at least one of ``radius + 1`` bands, so comparisons are limited to a *bucket*: fingerprints with the same
value in the same band. Oversized buckets are split recursively on their remaining bits without losing any pairs.
Buckets are scanned with bit slicing (see :mod:`bit_slices`), and a distributed union-find builds the components.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from starwright.llm.batches import (
    find_run_boundaries,
    slice_text_batches,
    rebatch_by_group,
)
from starwright.llm.bit_slices import find_hamming_pairs
from starwright.llm.documents import deduplicate_by_document_key, document_key
from starwright.llm.union_find import LINK_SCHEMA, find_roots, union_edges
from starwright.operators.joins import Lookup, look_up
from starwright.operators.reshaping import union_all
from starwright.sources.scratch import Stage, materialize, staging_area

_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_ROWS_PER_BATCH = 1 << 16


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed long: the bits set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words`` words forms a
    single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    votes = np.zeros(64, np.int64)
    while hashes := b"".join(
        map(xxh64_digest, islice(shingles, _SHINGLES_PER_BATCH), repeat(_SEED))
    ):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_size: int = 32_768,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` (16 hex digits) and ``component_id`` (minimum connected ID).

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``max_bucket_size`` limits the
    number of fingerprints compared pairwise in one bucket; it doesn't affect the result.

    Returns one row per input row. Null and blank texts have fingerprint 0 and are matched like any other, as are
    rows with null IDs. ``component_id`` is null only if every ID in the component is null. Other columns are ignored.
    """
    with staging_area(documents.sparkSession) as stage:
        fingerprints = stage(_compute_fingerprints(documents, shingle_words))
        groups = _group_fingerprints(fingerprints, radius, max_bucket_size, stage)
        min_ids = stage(
            groups.groupBy("root").agg(F.min("document.doc_id").alias("component_id"))
        )
        components = look_up(
            groups, [Lookup(min_ids, ["root"])], ["fingerprint"]
        ).select("fingerprint", "component_id")
        labelled = look_up(
            fingerprints, [Lookup(stage(components), ["fingerprint"])], ["document"]
        )
        fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
            "fingerprint"
        )
        return materialize(
            labelled.select("document.doc_id", fingerprint_hex, "component_id"),
            "near-duplicates",
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_size: int = 32_768,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, with all columns unchanged.

    The row with the smallest ID is kept, with null IDs ordered last. Identical rows are deduplicated too.
    """
    with staging_area(documents.sparkSession) as stage:
        groups = _group_fingerprints(
            _compute_fingerprints(documents, shingle_words),
            radius,
            max_bucket_size,
            stage,
        )
        min_keys = materialize(
            groups.groupBy("root")
            .agg(F.min("document").alias("document"))
            .drop("root"),
            "leaders",
        )
    return (
        deduplicate_by_document_key(documents)
        .join(min_keys, "document")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_size: int, stage: Stage
) -> DataFrame:
    """Return edges connecting all ``fingerprint`` values within ``radius`` bits. Input values must be distinct."""
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )
    to_split, masks, bucketed_dfs = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        band_masks = F.expr(
            f"map({', '.join(f'{mask}L, array({_refine_masks_sql(mask, radius)})' for mask in masks)})"
        )
        df = to_split.select(
            "fingerprint", F.explode(band_masks[F.col("mask")]).alias("mask")
        ).select("*", bucket)
        # A bucket with fewer free bits than bands can't be split, but it holds at most 2**radius fingerprints.
        bucket_sizes = df.groupBy("bucket", "mask").count()
        oversized = stage(
            bucket_sizes.filter(F.col("count") > max(max_bucket_size, 2**radius))
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            df = stage(
                look_up(df, [Lookup(oversized, ["bucket", "mask"])], ["fingerprint"])
            )
            to_split = df.filter(F.isnotnull("count"))
            df = df.filter(F.isnull("count"))
        bucketed_dfs.append(df.select("bucket", "fingerprint"))
    by_bucket = (
        union_all(bucketed_dfs)
        .repartition("bucket")
        .distinct()
        .sortWithinPartitions("bucket")
    )
    return by_bucket.mapInArrow(partial(_scan_buckets, radius), LINK_SCHEMA)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes = [
                compute_simhash(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "fingerprint": pa.array(hashes, pa.int64()),
                }
            )

    texts = documents.select(
        document_key().alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(
        hash_batches, texts.select("document").schema.add("fingerprint", "long")
    )


def _group_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_size: int, stage: Stage
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``document`` key and its component's ``root``."""
    deduplicated = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    roots = find_roots(
        link_fingerprints(deduplicated, radius, max_bucket_size, stage), stage
    )
    joined = deduplicated.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return stage(joined.withColumn("root", F.coalesce("root", "fingerprint")))


def _refine_masks_sql(mask: int, radius: int) -> str:
    """Split the free bits into ``radius + 1`` bands and return ``mask`` combined with each, as SQL literals."""
    free_bits = [
        bit for bit in (*(1 << i for i in range(63)), -(1 << 63)) if not mask & bit
    ]
    return ", ".join(
        f"{mask + sum(free_bits[band :: radius + 1])}L" for band in range(radius + 1)
    )


def _scan_buckets(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket", _ROWS_PER_BATCH):
        hashes = batch["fingerprint"].to_numpy()
        bounds = find_run_boundaries(batch["bucket"].to_numpy())
        for left, right in find_hamming_pairs(
            hashes.view(np.uint64), np.repeat(bounds[:-1], np.diff(bounds)), radius
        ):
            yield union_edges(hashes[left], hashes[right])
