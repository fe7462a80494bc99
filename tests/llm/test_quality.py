"""Test quality metrics against a brute-force reference, and host-level quality filtering."""

import re
from collections import Counter

import numpy as np
import pytest

from starwright.llm import quality
from starwright.llm.queries import quality_report
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    write_documents,
    random_text,
    uses_python_udf,
)

DOMAIN_DOCUMENTS_SCHEMA = "doc_id long, text string, source string, domain string, content_hash string, row string"


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    freqs = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if freqs[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if line.encode().split()]
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return len(words), *counts, len(words) < 50 or 100 * n_repeated > 50 * len(words)


@pytest.mark.parametrize("with_rows", [True, False])
def test_metrics_match_brute_force(spark, tmp_path, with_rows):
    texts = [
        "a",
        "a b",
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx \nx",
        "<a> | #1 & $2",
        "spam and eggs " * 30_000,
    ]
    texts += [
        random_text(1, 49),
        random_text(1, 50),
        f"{random_text(2, 25)} {random_text(3, 50)} {random_text(2, 25)}",
    ]
    texts += [random_text(seed, 200, "a\n") for seed in range(10)]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS] if with_rows else []
    actual = quality_report(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *measures(text or "")) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_rejects_low_quality_host_only_with_enough_samples(spark, as_if_large):
    hosts = {f"h{i}.example": (i % 4, 20) for i in range(20)}
    hosts |= {
        "https://www.Bad.example/a": (45, 2),
        "bad.example:80": (45, 3),
        "unlucky.example": (2, 1),
    }
    hosts |= {"hot.example": (20, 400), None: (30, 1)}
    texts = [
        (text, host)
        for host, (bad, good) in hosts.items()
        for text in ["short"] * bad + [random_text(1, 60)] * good
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += [
        (None, "short", "h1.example"),
        (None, random_text(2, 60), "h1.example"),
        (0, "short", "h0.example"),
        rows[0],
    ]
    documents_df = make_df(
        spark, [(*row, "x", "y", "z") for row in rows], DOMAIN_DOCUMENTS_SCHEMA
    )

    filtered_df = quality.filter_by_quality(documents_df)
    expected = [
        row
        for row in rows
        if row[1] != "short" and "bad.example" not in (row[2] or "").lower()
    ]
    assert Counter(collect_sorted(filtered_df)) == Counter(
        (*row, "x", "y", "z") for row in expected
    )
    assert not uses_python_udf(filtered_df) and not uses_python_udf(
        quality._compute_metrics(documents_df, "source")
    )
    rates = dict(
        collect_sorted(
            quality.evaluate_quality(documents_df), "domain", "host_failure_rate"
        )
    )
    assert (
        0
        < rates["h0.example"]
        < rates["unlucky.example"]
        < 0.5
        < rates["bad.example"]
        < 90 / 95
    )


def test_quality_filter_agrees_with_sample_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    labelled_df = quality_report(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    rows = labelled_df.filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.1
