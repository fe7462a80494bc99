"""Tests comparing DataFrame operators with brute-force results on the code paths for large and skewed tables."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.operators import (
    graphs,
    grouping,
    history,
    matching,
    medians,
    ordering,
    profiles,
    sampling,
)
from starwright.operators.categories import MAX_INLINE_RULES, standardize_columns
from starwright.operators.joins import Lookup, look_up
from starwright.session import session_settings
from tests.builders import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_keys(count, seed=0):
    """Generate random keys where about half are a single hot key and some are null."""
    return random.Random(seed).choices(
        ["hot", None, *"abcdefghi"], [10] + [1] * 10, k=count
    )


def group_nodes_by_component(assignments):
    components = defaultdict(set)
    for node, component_id in assignments:
        components[component_id].add(node)
    return {frozenset(nodes) for nodes in components.values()}


def find_connected_components(edges):
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = (components - overlapping) | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


def test_lookup_distributes_hot_and_null_keys_without_dropping_rows(spark):
    df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS found")
    joined = (
        look_up(df, [Lookup(lookup_df, ["key"])], ["id"])
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    ids, keys, values, partition_ids = (
        joined[column].to_pylist() for column in ("id", "key", "found", "task")
    )
    assert sorted(ids) == list(range(60_000))
    assert values == [
        -key if key is not None and key < 30_000 else None for key in keys
    ]
    assert max(Counter(partition_ids).values()) < 15_000


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    def get_join_plan(size):
        joined_df = look_up(
            spark.range(10**6),
            [Lookup(spark.range(size).withColumn("x", F.lit(1)), ["id"])],
            ["id"],
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert "Broadcast" in get_join_plan(100)
        assert "Broadcast" not in get_join_plan(100_000)


@pytest.mark.parametrize("count", [0, 1, 500])
def test_rows_are_numbered_in_order_without_gaps(spark, count):
    values = random.Random(0).sample(range(10**6), count)
    repartitioned_df = make_df(
        spark, [(value,) for value in values], "value int"
    ).repartition(5)
    numbered_df = ordering.number_rows(repartitioned_df.orderBy("value"), "no", 2**40)
    assert collect_sorted(numbered_df) == [
        (value, 2**40 + i) for i, value in enumerate(sorted(values), start=1)
    ]


def test_preceding_max_propagates_across_partitions(spark):
    rng = random.Random(0)
    values = [None] * 40 + [
        rng.choice([None, f"{rng.randrange(i + 1):03d}"]) for i in range(160)
    ]
    result_df = ordering.with_preceding_max(
        make_df(spark, list(enumerate(values)), "no int, v string").orderBy("no"),
        "v",
        "g",
    )
    assert collect_sorted(result_df, "no", "g") == [
        (i, max(filter(None, values[:i]), default=None)) for i in range(200)
    ]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_ties_share_a_rank(spark, within):
    rng = random.Random(0)
    rows = [
        (i, key or "z", rng.choice([0, 0, rng.randrange(60)]))
        for i, key in enumerate(make_skewed_keys(400))
    ]
    df = make_df(spark, rows, "no int, key string, value int")
    ranked_df = ordering.rank_descending(
        df, "value", "rank", within=within, spread_by=["no"]
    )
    expected = [
        (i, 1 + sum(v > value and (k == key or not within) for _, k, v in rows))
        for i, key, value in rows
    ]
    assert collect_sorted(ranked_df, "no", "rank") == expected


def test_group_medians_are_exact(spark):
    rng = random.Random(0)
    rows = [
        (key, rng.choice([None, 5.0, rng.uniform(-9, 9), rng.random()]))
        for key in make_skewed_keys(600)
    ]
    rows += [("pair", 1.0), ("pair", 2.0), ("lone", -3.0), ("empty", None)]
    values = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values[key].append(value)
    actual = medians.group_medians(
        make_df(spark, rows, "key string, value double"), ["key"], "value"
    ).collect()
    assert {key: stats for key, *stats in actual} == {
        k: [len(v), statistics.median(v)] for k, v in values.items()
    }


@pytest.mark.parametrize(
    "values",
    [
        [30, 39],
        [1, 1, 1, 8, 9],
        [1, 1, 2, 2],
        [x**2 for x in range(medians.SMALL_HISTOGRAM_THRESHOLD + 50)],
    ],
    ids=len,
)
def test_column_median_is_exact(spark, values):
    df = make_df(spark, [(value,) for value in [*values, None]], "value double")
    assert medians.median(df, "value") == statistics.median(values)


def test_impute_median_leaves_all_null_column_unchanged(spark):
    assert collect_sorted(
        medians.impute_median(make_df(spark, [(None,)], "value double"), "value")
    ) == [(None,)]


def test_mode_per_group_evaluates_columns_jointly(spark):
    rows = [
        ("a", "x", 2),
        ("a", "x", 3),
        ("a", "x", 4),
        ("a", "y", 1),
        ("a", "y", 1),
        ("b", "y", 1),
        ("b", "x", 9),
    ]
    df = make_df(spark, rows, "key string, text string, number int")
    assert collect_sorted(grouping.mode_per_group(df, ["key"], ["text", "number"])) == [
        ("a", "y", 1),
        ("b", "x", 9),
    ]


@pytest.mark.parametrize("chance_of_change", [0.005, 0.5])
def test_scd2_versions_span_partition_boundaries(spark, chance_of_change):
    rng, state, rows = random.Random(1), {}, []
    for i, key in enumerate(key or "z" for key in make_skewed_keys(800)):
        if rng.random() < chance_of_change:
            state[key] = rng.choice([None, "x", "y"])
        rows.append((key, i // 7, i, state.get(key)))

    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(key_rows, lambda row: row[3])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (key, n + 1, value, times[0], end_times[n], len(times))
            for n, (value, times) in enumerate(runs)
        ]
    df = make_df(spark, rows, "key string, seen int, no int, value string")
    assert (
        collect_sorted(history.build_scd2_versions(df, "key", ["value"], "seen", "no"))
        == expected
    )


def test_stratified_sample_is_unbiased_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 3 THEN NULL ELSE id % 10 END AS stratum"
    )
    sampled_rows = collect_sorted(sampling.stratified_sample(df, ["stratum"], "id", 20))
    assert sampled_rows == collect_sorted(
        sampling.stratified_sample(df.repartition(7), ["stratum"], "id", 20)
    )
    assert Counter(stratum for _, stratum, _, _ in sampled_rows) == {
        None: 3,
        **dict.fromkeys(range(10), 20),
    }
    assert sum(weight for *_, weight in sampled_rows) == pytest.approx(3000)
    assert statistics.mean(row[0] for row in sampled_rows) == pytest.approx(
        1500, abs=200
    )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(199, node) for node in range(100, 160)]
        + [(500, 500)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    actual = matching.connected_components(
        make_df(spark, edges * 2, "node int, other int")
    ).collect()
    assert group_nodes_by_component(actual) == find_connected_components(edges)


def test_strings_share_blocking_key_iff_within_one_edit(spark):
    def is_within_one_edit(left, right):
        edits = [
            (i, a, b) for i in range(len(left) + 1) for a in (0, 1) for b in (0, 1)
        ]
        return any(
            left[:i] == right[:i] and left[i + a :] == right[i + b :]
            for i, a, b in edits
        )

    rng = random.Random(0)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(6))) for _ in range(80)] + [
        "x" * 300,
        "x" * 299 + "é",
    ]
    nodes_by_key = defaultdict(set)
    df = make_df(spark, list(enumerate(texts)), "no int, text string")
    for node, key in matching.one_edit_keys(df, "no", "text").collect():
        nodes_by_key[key].add(node)
    pairs = {
        pair
        for nodes in nodes_by_key.values()
        for pair in combinations(sorted(nodes), 2)
    }
    assert pairs == {
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if is_within_one_edit(texts[i], texts[j])
    }


def test_one_edit_candidates_keeps_all_matches_and_drops_unmatched_rows(spark):
    texts = ["abc😀efg"[:size] for size in range(8)]
    edits = [("x", 0), ("x", 1), ("", 1), ("", 0)]
    pairs = [
        (t, t[:i] + insert + t[i + skip :])
        for t in texts
        for i in range(len(t) + 1)
        for insert, skip in edits
    ]
    matched = [(text, town) for town, pair in enumerate(pairs) for text in pair]
    unmatched = [("abcdef", -1), ("uvwxyz", -1), ("abcdef", -2)]
    df = make_df(
        spark,
        [(i, *row) for i, row in enumerate(matched + unmatched)],
        "no int, text string, town int",
    )
    assert collect_sorted(
        matching.one_edit_candidates(df, "no", "text", "town"), "text", "town"
    ) == sorted(matched)


def test_scd2_partition_size_is_bounded_for_hot_key(spark, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(sorted_df):
        df = ordering.sliced(sorted_df)
        partition_sizes.extend(
            size for _, size in df.groupBy(ordering.PARTITION_COLUMN).count().collect()
        )
        return df

    monkeypatch.setattr(history, "sliced", record_partition_sizes)
    events_df = spark.range(6000).selectExpr(
        "'hot' AS key", "id DIV 2000 % 2 AS age", "id DIV 2 AS at", "id"
    )
    versions_df = history.build_scd2_versions(
        events_df, "key", ["age"], "at", "id", slice_rows=250
    )
    expected = [
        ("hot", 1, 0, 0, 1000, 2000),
        ("hot", 2, 1, 1000, 2000, 2000),
        ("hot", 3, 0, 2000, None, 2000),
    ]
    assert collect_sorted(versions_df) == expected
    assert max(partition_sizes) < 500


def test_shortest_path_lengths_in_deep_and_cyclic_graphs(spark):
    rng = random.Random(0)
    edges = [("chain", node, node + 1) for node in range(14)] + [("loop", 1, 1)]
    edges += [("web", rng.randrange(15), rng.randrange(15)) for _ in range(25)]
    hops, frontier, depth = {}, set(edges), 1
    while frontier:
        hops |= dict.fromkeys(frontier, depth)
        frontier = {
            (g, s, t)
            for g, s, via in frontier
            for h, start, t in edges
            if (h, start) == (g, via)
        } - set(hops)
        depth += 1
    result_df = graphs.shortest_path_lengths(
        make_df(spark, edges, "graph string, source int, target int"), ["graph"]
    )
    assert collect_sorted(result_df) == sorted(
        (*pair, length) for pair, length in hops.items() if pair[1] != pair[2]
    )


def test_page_rank_matches_exact_solution_with_dangling_nodes_and_rank_sinks(spark):
    edges = [
        (0, 1, 5),
        (0, 2, 1),
        (1, 0, 2),
        (1, 1, 1),
        (2, 3, 1),
        (2, 4, 3),
        (4, 5, 1),
        (5, 4, 7),
        (6, 0, 1),
    ]
    weights = np.zeros((7, 7))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(7) - 0.85 * transition_matrix.T, np.full(7, 0.15 / 7)
    )
    scores = collect_sorted(
        graphs.page_rank(make_df(spark, edges, "source int, target int, weight int"))
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("further_rules", [0, MAX_INLINE_RULES])
def test_synonyms_ignore_case_resolve_conflicts_and_do_not_chain(spark, further_rules):
    rules = [
        ("c", " SR ", "Senior"),
        ("c", "sr", "Lead"),
        ("c", "info", "IT"),
        ("c", "IT", "Tech"),
        ("c", "x", None),
    ]
    rules += [("c", f"spelling {i}", "Unused") for i in range(further_rules)]
    synonyms_df = make_df(
        spark,
        [*rules, ("other", "x", "No")],
        "column_name string, spelling string, canonical string",
    )
    df = make_df(
        spark, list(enumerate(["Sr", "INFO", "it", "x", None])), "no int, c string"
    )
    assert collect_sorted(standardize_columns(df, ["c"], synonyms_df)) == list(
        enumerate(["Lead", "IT", "Tech", "X", None])
    )


def test_type_inference_considers_all_rows(spark):
    rows = [("1", "1", "True", "1/2/2024", "NA")] * 50 + [
        (" -2 ", "2,5", "FALSE", "soon", None)
    ]
    df = make_df(spark, rows, "a string, b string, c string, d string, e string")
    inferred = collect_sorted(
        profiles.infer_column_types({"t": df}), "column_name", "inferred_type"
    )
    assert dict(inferred) == {
        "a": "bigint",
        "b": "double",
        "c": "boolean",
        "d": "string",
        "e": "string",
    }
