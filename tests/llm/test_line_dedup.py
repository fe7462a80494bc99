"""Tests for fuzzy line deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.llm.line_dedup import remove_repeated_lines
from starwright.llm.minhash import MinHashConfig
from starwright.llm.queries import documents_without_repeated_lines
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    write_documents,
    random_text,
    min_node_per_component,
)


def similar_pairs(
    lines: list[str], shingle_size: int = 8, threshold: float = 0.8
) -> list[tuple[int, int]]:
    shingles = [
        {
            line[start : start + shingle_size]
            for start in range(max(1, len(line) - shingle_size + 1))
        }
        for line in lines
    ]
    pairs = combinations(range(len(lines)), 2)
    overlaps = {(a, b): len(shingles[a] & shingles[b]) for a, b in pairs}
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
    ]


def reference_line_dedup(rows: list[tuple]) -> Counter:
    rows = sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0]))
    lines = list(
        dict.fromkeys(line for _, text in rows for line in (text or "").split("\n"))
    )
    component_by_line = dict(
        zip(lines, min_node_per_component(len(lines), similar_pairs(lines)))
    )
    seen = set()
    result = Counter()
    for doc_id, text in rows:
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or component_by_line[line] not in seen:
                retained_lines.append(line)
            seen.add(component_by_line[line])
        result[doc_id, text and "\n".join(retained_lines)] += 1
    return result


def apply_random_edits(line: str, seed: int, num_edits: int) -> str:
    rng, chars = random.Random(seed), list(line)
    for index in rng.sample(range(len(chars)), num_edits):
        chars[index] = rng.choice("XYZ")
    return "".join(chars)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab🙂", min_size=1, max_size=30), min_size=1, max_size=6),
    st.sampled_from([2, 8]),
)
def test_similar_pairs_match_exact_jaccard(lines, shingle_size):
    later, earlier = MinHashConfig(0.5, shingle_size).similar_pairs(lines)
    assert sorted(zip(earlier, later)) == similar_pairs(lines, shingle_size, 0.5)


def test_lsh_bands_match_pairs_just_above_threshold_but_not_unrelated_lines():
    lines = [random_text(seed, 6 + seed % 60) for seed in range(3000)]
    truncated = [line[: len(line) - (len(line) - 7) // 5] for line in lines]
    keys = MinHashConfig().band_keys(lines)
    truncated_keys = MinHashConfig().band_keys(truncated)
    assert (keys == truncated_keys).any(axis=1).mean() > 0.99
    assert len(np.unique(keys)) == keys.size


def test_keeps_first_line_of_each_connected_component(spark):
    footer = random_text(1, 30)
    quote = random_text(2, 40)
    overlapping_lines = [quote[step * 15 : 160 + step * 15] for step in range(4)]
    rows = [
        (i, f"{random_text(100 + i, 20)}\n\n{apply_random_edits(footer, i, i % 4)}")
        for i in range(40)
    ]
    rows += [
        (50 + step, f"{line}\nok\nok") for step, line in enumerate(overlapping_lines)
    ] + [(None, footer), *EDGE_CASE_DOCUMENTS]
    input_df = make_documents_df(spark, rows).withColumn("n_chars", F.length("text"))
    result_df = remove_repeated_lines(input_df)
    assert result_df.dtypes == input_df.dtypes
    actual = collect_sorted(result_df, "doc_id", "text", "n_chars")
    assert Counter(row[:2] for row in actual) == reference_line_dedup(rows)
    assert all(n_chars == len(text) for _, text, n_chars in actual if text is not None)
    assert (53, "", 0) in actual


def test_tiling_large_near_duplicate_bucket_preserves_components(spark):
    line = random_text(3, 60)
    variants = [apply_random_edits(line, seed, 1 + seed % 7) for seed in range(150)]
    variants += [
        apply_random_edits(variant, 1000 + seed, 1)
        for seed, variant in enumerate(variants)
    ]
    rows = [
        (doc_id, f"{variant}\nOn every page") for doc_id, variant in enumerate(variants)
    ]
    expected = reference_line_dedup(rows)
    assert sum(bool(text) for _, text in expected) > 20
    assert (
        Counter(
            collect_sorted(
                remove_repeated_lines(make_documents_df(spark, rows), tile_lines=8),
                "doc_id",
                "text",
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        documents_without_repeated_lines(spark, write_documents(tmp_path, [])).collect()
        == []
    )
