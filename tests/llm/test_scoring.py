"""Test the context-mixing model on held-out text, and the unigram baseline against a brute-force reference."""

from collections import Counter
from dataclasses import replace
from math import log2, log10, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm import context_mixing
from starwright.llm.context_mixing import ContextModel
from starwright.llm.queries import language_model_scores, read_documents
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    write_documents,
    is_held_out,
    random_text,
)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return read_documents(spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="module")
def model(sample):
    return context_mixing.train(sample.filter("doc_id % 5 > 0"))


def bits_per_byte(df, model):
    return (
        context_mixing.score(df, model).agg(F.sum("bits") / F.sum("n_bytes")).first()[0]
    )


def test_each_learned_component_reduces_held_out_loss(sample, model):
    held_out_df = sample.filter("doc_id % 5 = 0")
    uncorrected_model = replace(model, corrections=np.zeros_like(model.corrections))
    losses = [
        bits_per_byte(held_out_df, variant)
        for variant in (model, uncorrected_model, ContextModel(model.counts))
    ]
    assert losses == sorted(losses)
    assert losses[0] < 2.7
    assert (
        bits_per_byte(held_out_df.withColumn("text", F.reverse("text")), model)
        > 2 * losses[0]
    )


def test_next_byte_probabilities_sum_to_one(model):
    mixer = context_mixing._Mixer(model.weights, model.corrections)
    counts = context_mixing._ContextCounts(model.counts.toArrow(), range(6))
    for context in (b" the ", b"\n\n\n\n\n", b"\xff#zq7"):
        events = np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
            np.uint64,
        )
        assert (2 ** -mixer.costs(events, counts)).sum() == pytest.approx(1)


def test_scores_use_exact_context_counts(spark):
    def iter_bit_contexts(text):
        data = b"\n" * 5 + text.encode() + b"\n"
        for pos in range(5, len(data)):
            bits = f"{data[pos]:08b}"
            for prefix_len, bit in enumerate(bits):
                yield [
                    (data[pos - order : pos], bits[:prefix_len]) for order in range(6)
                ], int(bit)

    def log_loss(contexts, bit):
        odds_against = prod(
            (counts[ctx, 1 - bit] + 0.2) / (counts[ctx, bit] + 0.2) for ctx in contexts
        )
        return log2(1 + odds_against ** (1 / 6))

    train_texts = [random_text(1, 500), "a" * 2000 + "b"]
    rows = list(enumerate([*train_texts, random_text(2, 100), "aaaaab", "0123 漢字"]))
    counts = Counter(
        (ctx, bit)
        for text in train_texts
        for contexts, bit in iter_bit_contexts(text)
        for ctx in contexts
    )
    expected = [
        (
            i,
            pytest.approx(
                sum(log_loss(*step) for step in iter_bit_contexts(text)), rel=1e-5
            ),
        )
        for i, text in rows
    ]
    equal_weight_model = ContextModel(
        context_mixing.train(make_documents_df(spark, rows[: len(train_texts)])).counts
    )
    assert (
        collect_sorted(
            context_mixing.score(make_documents_df(spark, rows), equal_weight_model),
            "doc_id",
            "bits",
        )
        == expected
    )


def test_scores_are_independent_of_block_shard_and_tile_sizes(
    sample, model, monkeypatch
):
    df = sample.select(
        "doc_id",
        F.repeat("text", 8).alias("text"),
        F.timestamp_seconds("doc_id").alias("seen"),
    )
    expected = collect_sorted(context_mixing.score(df, model))
    monkeypatch.setattr(context_mixing, "_EVENTS_PER_SHARD", 4000)
    monkeypatch.setattr(context_mixing, "_REQUESTS_PER_TILE", 2000)
    assert (
        collect_sorted(context_mixing.score(df.coalesce(1), model, block_bytes=1))
        == expected
    )


def test_scores_are_independent_of_partitioning_and_other_documents(sample, model):
    other_model = context_mixing.train(sample.filter("doc_id % 5 > 0").repartition(3))
    expected = dict(
        collect_sorted(context_mixing.score(sample, model), "doc_id", "score")
    )
    for doc_id, score in collect_sorted(
        context_mixing.score(sample.filter("doc_id % 50 = 7"), other_model),
        "doc_id",
        "score",
    ):
        assert score == pytest.approx(expected[doc_id], rel=1e-5)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = context_mixing.train(make_documents_df(spark, []))
    scored_df = context_mixing.score(
        make_documents_df(spark, [(1, None), (2, " A \t é ")]), untrained_model
    )
    assert collect_sorted(scored_df, "n_bytes", "bits_per_byte", "row") == [
        (1, pytest.approx(8), "x"),
        (5, pytest.approx(8), "x"),
    ]


@pytest.mark.parametrize("with_rows", [True, False])
def test_unigram_baseline_matches_brute_force(spark, tmp_path, with_rows):
    regular_rows = [
        (doc_id, "END end " + random_text(doc_id, 40, "abAB")) for doc_id in range(50)
    ]
    rows = regular_rows + EDGE_CASE_DOCUMENTS if with_rows else []
    tokenized = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized)
        if not is_held_out(doc_id, 10)
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            *(
                doc_id,
                is_held_out(doc_id, 10),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            round(
                sum(
                    log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                    for token in tokens
                ),
                3,
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]
    actual = language_model_scores(spark, write_documents(tmp_path, rows)).collect()
    assert Counter((*row[:5], round(row.base_score, 3)) for row in actual) == Counter(
        expected
    )
    assert all(-1e7 < row.score < 0 for row in actual)
