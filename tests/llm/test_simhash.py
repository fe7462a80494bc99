"""Test SimHash grouping, the bit-sliced scan and union-find against brute-force references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starwright.llm import simhash
from starwright.llm.bit_slices import find_hamming_pairs
from starwright.llm.queries import near_duplicate_groups
from starwright.llm.union_find import LINK_SCHEMA, find_roots
from starwright.sources.scratch import staging_area
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    write_documents,
    random_text,
    min_node_per_component,
)

ROWS = [
    (i, f"{random_text(i % 8, 700)} {random_text(100 + i, i % 5)}") for i in range(60)
]
ROWS += [
    (60, "One"),
    (61, "one\n"),
    (62, "two WORDS"),
    (63, "É"),
    (64, "é"),
    (None, "ONE"),
    *EDGE_CASE_DOCUMENTS,
]


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def make_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(count)
    )
    return list({rng.choice(centres) ^ mask: None for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_scan_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(500)
    bucket_starts = np.arange(len(fingerprints)) // 150 * 150
    batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), bucket_starts, radius
    )
    actual = [pair for later, earlier in batches for pair in zip(earlier, later)]
    assert sorted(actual) == [
        (i, j)
        for i, j in find_pairs_within_radius(fingerprints, radius)
        if i >= bucket_starts[j]
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark, as_if_large):
    fingerprints = make_clustered_fingerprints(600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(spark, [(value,) for value in signed], "fingerprint long")
    with staging_area(spark) as stage:
        edge_rows = simhash.link_fingerprints(fingerprints_df, 2, 40, stage).collect()
    edges = [(signed.index(node), signed.index(root)) for node, root in edge_rows]
    assert min_node_per_component(len(fingerprints), edges) == min_node_per_component(
        len(fingerprints), find_pairs_within_radius(fingerprints, 2)
    )


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [
        *pairwise(nodes[:120]),
        *((max(nodes[120:300]), node) for node in nodes[120:300]),
    ]
    edges += [*zip(nodes[300:340], nodes[340:380])] * 2
    with staging_area(spark) as stage:
        roots = collect_sorted(
            find_roots(make_df(spark, edges, LINK_SCHEMA), stage, links_per_task=130)
        )
    assert roots == [
        (node, root)
        for node, root in enumerate(min_node_per_component(400, edges))
        if node != root
    ]


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(
    spark, tmp_path
):
    fingerprints = [reference_simhash(text or "") for _, text in ROWS]
    labels = min_node_per_component(
        len(ROWS), find_pairs_within_radius(fingerprints, 2)
    )
    assert len(set(labels)) < len(set(fingerprints))
    min_doc_ids = {
        label: min(
            (
                row[0]
                for row, row_label in zip(ROWS, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        for label in labels
    }
    expected = [
        (row[0], f"{value:016x}", min_doc_ids[label])
        for row, value, label in zip(ROWS, fingerprints, labels)
    ]
    assert Counter(
        collect_sorted(near_duplicate_groups(spark, write_documents(tmp_path, ROWS)))
    ) == Counter(expected)

    deduplicated_df = simhash.drop_near_duplicates(make_documents_df(spark, ROWS))
    assert deduplicated_df.columns == make_documents_df(spark, ROWS).columns
    actual = collect_sorted(deduplicated_df, "doc_id", "text")
    assert Counter(doc_id for doc_id, _ in actual) == Counter(min_doc_ids.values())
    assert set(actual) <= set(ROWS)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []
