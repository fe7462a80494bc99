"""Tests that invalid UTF-8 in crawled text does not fail a job, since Spark doesn't validate stored strings.

The test text is synthetic and deliberately corrupted.
"""

import pytest
from pyspark.sql import functions as F

from starwright.llm import (
    bpe,
    context_mixing,
    extraction,
    language,
    line_dedup,
    packing,
    pseudonyms,
    quality,
    simhash,
)
from starwright.llm.queries import (
    MULTILINGUAL_RANKS,
    PACKING_TOKENIZER,
    resolve_tokenizer_file,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import random_text

INVALID_UTF8_BYTES = random_text(1, 60).encode() + b" caf\xe9 \xff end"
DECODED_TEXT = INVALID_UTF8_BYTES.decode(errors="replace")


@pytest.fixture(scope="module")
def twins(spark):
    """Return document 1 with invalid UTF-8 and document 2 with the same text using replacement characters."""
    df = make_df(
        spark,
        [(1, INVALID_UTF8_BYTES, "xa"), (2, DECODED_TEXT.encode(), "xb")],
        "doc_id long, text binary, lang string",
    )
    return df.withColumns(
        {"text": F.col("text").cast("string"), "source": F.lit("example.org")}
    )


def test_tokenization_replaces_invalid_utf8(spark, twins):
    ranks = bpe.read_ranks(spark, resolve_tokenizer_file(MULTILINGUAL_RANKS))
    assert (
        collect_sorted(bpe.decode(bpe.encode(twins, ranks), ranks), "decoded")
        == [(DECODED_TEXT.encode(),)] * 2
    )
    invalid, sanitized = collect_sorted(
        packing.pack_documents(twins, resolve_tokenizer_file(PACKING_TOKENIZER)), "ids"
    )
    assert invalid == sanitized


def test_language_training_and_prediction_replace_invalid_utf8(twins):
    invalid, sanitized = collect_sorted(
        language.predict_languages(twins, language.train_language_model(twins)),
        "lang_pred",
        "score",
    )
    assert invalid == sanitized


def test_extraction_replaces_invalid_utf8(twins):
    pages = twins.selectExpr(
        "doc_id AS page_id", "source AS url", "'<article>' || text AS html"
    )
    assert (
        collect_sorted(
            extraction.extract(pages, extraction.train_weights(pages)), "text"
        )
        == [(DECODED_TEXT,)] * 2
    )


def test_sanitized_line_is_duplicate_of_invalid_line(twins):
    assert collect_sorted(
        line_dedup.find_repeated_lines(twins), "document.doc_id", "numbers"
    ) == [(2, [0])]


def test_other_operators_keep_both_documents(twins):
    assert (
        collect_sorted(quality.evaluate_quality(twins), "n_words", "kept")
        == [(63, True)] * 2
    )
    assert collect_sorted(simhash.find_near_duplicates(twins), "doc_id") == [(1,), (2,)]
    scored = context_mixing.score(twins, context_mixing.train(twins))
    assert collect_sorted(scored, "n_bytes") == [
        (len(text + b"\n"),) for text in (INVALID_UTF8_BYTES, DECODED_TEXT.encode())
    ]
    assert (
        collect_sorted(
            pseudonyms.pseudonymize(twins, "made up").select(F.make_valid_utf8("text"))
        )
        == [(DECODED_TEXT,)] * 2
    )
