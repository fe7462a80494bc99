"""Exact top-k search by inner product, after Li et al., "FEXIPRO" (SIGMOD 2017).

Candidates are visited by descending length, so a query is finished as soon as the product of the lengths is
below its k-th best score. Before that, vectors are compared in the basis of the candidates' singular vectors,
where the first coordinates carry most of a product. That partial sum plus the Cauchy-Schwarz bound on the rest
rules out most pairs, and only the others are multiplied in full, as integers.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import get_segment_positions, find_run_boundaries
from starwright.operators.ordering import number_rows, top_per_group
from starwright.sources.scratch import materialize, staging_area

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Bounds are widened by this share of the product of the lengths, far more than rounding can take from them.
_TOLERANCE = 1e-9
_QUERIES_PER_BATCH = 128
_ELEMENTS_PER_BATCH = 1 << 21
_LENGTH_STEPS = 256
_HIT_SCHEMA = "query long, query_id long, vec_id long, score long"


class _Basis(NamedTuple):
    """The candidates' right singular vectors as columns, strongest first, and how many go into partial sums."""

    rotation: np.ndarray
    head: int

    def summarise(self, vectors: np.ndarray) -> np.ndarray:
        """The first rotated coordinates and the length of the rest. Their product bounds that of the vectors."""
        rotated = vectors @ self.rotation
        return np.column_stack(
            [rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)]
        )


def quantize(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null for one that is null or not finite, an error beyond a long."""

    def quantized(x: Column) -> Column:
        fits = (scale * x >= float(_LOWEST)) & (scale * x < -float(_LOWEST))
        too_large = F.raise_error(F.lit("A quantized component does not fit a long"))
        return F.when(fits, F.floor(scale * x)).when(F.abs(x) < float("inf"), too_large)

    return F.transform(vector.cast("array<double>"), quantized)


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    head_energy: float = 0.85,
    query_block: int = 4096,
    candidate_block: int = 16384,
) -> DataFrame:
    """Each query's ``k`` best candidates: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id,
    and a query never finds its own id. Rows take no part if their id, vector or a component is null. Missing
    trailing components count as zero. Repeated rows each count. Vectors may have any length; it is an error only if
    a score that belongs in the result reaches either end of the range of a long.

    A task holds one block of queries and one of candidates. All queries first meet the longest block, and its
    k-th score decides how many other blocks they reach. They are then grouped anew by that reach, so a block of short
    candidates is copied only for the few queries that need it. Partial sums cover ``head_energy`` of the candidates'
    squared length. None of these three settings changes the result.
    """
    with staging_area(candidates.sparkSession) as stage:
        queries, candidates = stage(_filter_valid_vectors(queries)), stage(
            _filter_valid_vectors(candidates)
        )
        sizes = [
            rows.agg(F.count("*"), F.max(F.size("vector"))).first()
            for rows in (queries, candidates)
        ]
        (query_count, candidate_count), width = [count for count, _ in sizes], max(
            size or 1 for _, size in sizes
        )
        basis = _compute_singular_basis(candidates, width, head_energy)

        queries = number_rows(queries.orderBy("vec_id"), "query", after=-1)
        candidates = number_rows(
            candidates.orderBy(F.desc("length"), "vec_id"), "place", after=-1
        )
        candidates = stage(
            candidates.withColumn("block", F.expr(f"place DIV {candidate_block:d}"))
        )

        def search(asking: DataFrame, blocks: Column, demand: Column) -> DataFrame:
            """The hits among some blocks, each of which meets the queries whose ``turn`` is below its ``demand``."""
            asking = asking.withColumn(
                "query_block", F.expr(f"turn DIV {query_block:d}")
            )
            wanted_by = F.sequence(F.lit(0), F.ceil(demand / query_block) - 1)
            offered = candidates.filter(blocks & (demand > 0)).withColumn(
                "query_block", F.explode(wanted_by)
            )
            tiles = asking.groupBy("query_block", "block").cogroup(
                offered.groupBy("query_block", "block")
            )
            return tiles.applyInArrow(
                lambda left, right: _search_tile(left, right, basis, k), _HIT_SCHEMA
            )

        def best(hits: DataFrame) -> DataFrame:
            return top_per_group(
                hits, ["query"], [F.desc("score"), "vec_id"], k, "rank"
            )

        unbounded = F.lit(float("-inf"))
        to_longest = queries.withColumns(
            {"turn": F.col("query"), "block": F.lit(0).cast("long"), "floor": unbounded}
        )
        seeds = stage(best(search(to_longest, F.col("block") == 0, F.lit(query_count))))
        hits = seeds.drop("rank")
        if candidate_count > candidate_block:
            floors = seeds.filter(F.col("rank") == k).select(
                "query", F.col("score").cast("double").alias("floor")
            )
            seeded = queries.join(floors, "query", "left").withColumn(
                "floor", F.coalesce("floor", unbounded)
            )
            seeded = seeded.withColumn(
                "reach",
                _find_cutoff_block(candidates, candidate_count, candidate_block),
            )
            unfinished = number_rows(
                seeded.filter("reach > 0").orderBy(F.desc("reach"), "query"),
                "turn",
                after=-1,
            )
            onward = unfinished.withColumn(
                "block", F.explode(F.sequence(F.lit(1), "reach"))
            )
            hits = hits.unionByName(
                search(onward, F.col("block") > 0, _count_queries_per_block(unfinished))
            )
        overflow = F.raise_error(
            F.format_string(
                "The score of %d and %d does not fit a long", "query_id", "vec_id"
            )
        )
        score = (
            F.when(F.col("score").isin(_LOWEST, _HIGHEST), overflow)
            .otherwise(F.col("score"))
            .alias("score")
        )
        return materialize(
            best(hits).select("query_id", "rank", "vec_id", score), "inner-products"
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """The rows that take part, with their ``length``. A null component makes the length null."""
    length = F.sqrt(
        F.aggregate(
            F.col("vector").cast("array<double>"),
            F.lit(0.0),
            lambda total, x: total + x * x,
        )
    )
    measured = rows.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        length.alias("length"),
    )
    return measured.filter(F.isnotnull("vec_id") & F.isnotnull("length"))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_singular_basis(
    candidates: DataFrame, width: int, head_energy: float
) -> _Basis:
    """Decompose the Gram matrix of all candidates, which has only ``width`` squared cells."""

    def partial_gram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], width).astype(float)
            total += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    parts = candidates.select("vector").mapInArrow(
        partial_gram, "cell long, value double"
    )
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((width, width))
    gram.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    _, energies, directions = np.linalg.svd(gram)
    return _Basis(
        directions.T,
        int(np.searchsorted(energies.cumsum(), head_energy * energies.sum())) + 1,
    )


def _find_cutoff_block(candidates: DataFrame, count: int, block_rows: int) -> Column:
    """For a query, a block after which no candidate is long enough to reach its ``floor``."""
    blocks = ceil(count / block_rows)
    stride = ceil(blocks / _LENGTH_STEPS)
    steps = [
        row.length
        for row in candidates.filter(
            F.col("place") % (stride * block_rows) == 0
        ).collect()
    ]
    reached = F.filter(
        F.lit(steps),
        lambda step: step * F.col("length") * (1 + _TOLERANCE) >= F.col("floor"),
    )
    return F.greatest(
        F.least(F.size(reached).cast("long") * stride, F.lit(blocks)) - 1, F.lit(0)
    )


def _count_queries_per_block(queries: DataFrame) -> Column:
    """For a candidate, how many queries ``reach`` its block. There are at most ``_LENGTH_STEPS`` different reaches."""
    histogram = sorted(queries.groupBy("reach").count().collect(), reverse=True)
    reaches = F.lit([reach for reach, _ in histogram]).cast("array<long>")
    totals = F.lit(list(accumulate((count for _, count in histogram), initial=0)))
    return totals[F.size(F.filter(reaches, lambda reach: reach >= F.col("block")))]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, basis: _Basis, k: int
) -> pa.Table:
    """Each query's best candidates in one block, leaving out those below its ``floor``."""
    width = len(basis.rotation)
    candidates = candidates.sort_by("place")
    vectors, query_vectors = (
        _to_matrix(side["vector"].combine_chunks(), width)
        for side in (candidates, queries)
    )
    summaries = basis.summarise(vectors)
    query_summaries = basis.summarise(query_vectors)
    ids = candidates["vec_id"].to_numpy()
    lengths = candidates["length"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_lengths = queries["length"].to_numpy()
    floors = queries["floor"].to_numpy().copy()
    strip = max(16, _ELEMENTS_PER_BATCH // (_QUERIES_PER_BATCH * width))

    nothing = np.empty((3, 0), np.int64)
    found = [nothing]
    for first in range(0, len(queries), _QUERIES_PER_BATCH):
        active = np.arange(first, min(first + _QUERIES_PER_BATCH, len(queries)))
        best = nothing
        for start in range(0, len(candidates), strip):
            active = active[
                query_lengths[active] * lengths[start] * (1 + _TOLERANCE)
                >= floors[active]
            ]
            if not active.size:
                break
            bounds = query_summaries[active] @ summaries[start : start + strip].T
            needed = (
                floors[active] - _TOLERANCE * query_lengths[active] * lengths[start]
            )
            rows, columns = np.nonzero(bounds >= needed[:, None])
            asking, offered = active[rows], start + columns
            scores = np.einsum("ij,ij->i", query_vectors[asking], vectors[offered])
            # These products may have wrapped around. Python's integers don't, and clipping keeps their order.
            wide = np.flatnonzero(
                query_lengths[asking] * lengths[offered] * (1 + _TOLERANCE) >= _HIGHEST
            )
            if wide.size:
                exact = (
                    query_vectors[asking[wide]].astype(object) * vectors[offered[wide]]
                ).sum(axis=1)
                scores[wide] = exact.clip(_LOWEST, _HIGHEST)
            is_hit = (scores >= floors[asking]) & (ids[offered] != query_ids[asking])
            if is_hit.any():
                best = _keep_top_k(
                    np.hstack(
                        [best, np.stack([asking, ids[offered], scores])[:, is_hit]]
                    ),
                    k,
                    floors,
                )
        found.append(best)

    asking, found_ids, scores = np.hstack(found)
    numbers = queries["query"].to_numpy()[asking]
    return pa.table(
        {
            "query": numbers,
            "query_id": query_ids[asking],
            "vec_id": found_ids,
            "score": scores,
        }
    )


def _keep_top_k(hits: np.ndarray, k: int, floors: np.ndarray) -> np.ndarray:
    """Cut rows of query, id and score to ``k`` columns per query, and raise the floors of queries that have ``k``."""
    # The complement reverses the order of all longs, while negating the lowest would wrap around.
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    ranks = get_segment_positions(np.diff(find_run_boundaries(hits[0])))
    floors[hits[0, ranks == k - 1]] = hits[2, ranks == k - 1]
    return hits[:, ranks < k]
