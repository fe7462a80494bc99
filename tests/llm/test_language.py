"""Tests for language identification on held-out documents."""

import random
import string

import numpy as np
import pytest

from starwright.llm import language
from starwright.llm.queries import document_languages, read_documents
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    write_documents,
    is_held_out,
    random_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_predicts_language_of_held_out_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    rows = (
        document_languages(spark, tables_dir)
        .join(read_documents(spark, tables_dir).drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == is_held_out(row.doc_id, 5) and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


@pytest.mark.parametrize("count", [4, 5, 12, 40])
def test_decode_corrects_single_bit_errors(count):
    codewords = language.make_codewords(count)
    model = language.LanguageModel([], codewords, np.empty(0), np.ones(codewords.shape))
    for bit in range(codewords.shape[1]):
        margins = 3.0 * codewords
        margins[:, bit] *= -1
        assert language.decode(model, margins).argmax(axis=1).tolist() == list(
            range(count)
        )


def test_handles_many_languages_mixed_text_and_edge_cases(spark):
    alphabets = {
        f"l{i}": "".join(random.Random(i).sample(string.ascii_lowercase, 7))
        for i in range(8)
    }
    labels = list(alphabets)
    rows = [
        (i, random_text(i, 40, alphabets[labels[i % 8]]), labels[i % 8])
        for i in range(400)
    ]
    invalid_rows = [(500, None, "l0"), (501, "123", "digits"), (502, "no label", None)]
    model = language.train_language_model(
        make_df(spark, rows[:320] + invalid_rows, LABELLED_SCHEMA),
        texts_per_language=30,
    )
    assert model.languages == labels

    mixed_row = (600, " ".join(text for _, text, _ in rows[320:]))
    test_df = make_documents_df(
        spark,
        [row[:2] for row in rows[320:]]
        + [mixed_row, (601, "12 + 3")]
        + EDGE_CASE_DOCUMENTS,
    )
    predictions = collect_sorted(
        language.predict_languages(test_df, model), "doc_id", "lang_pred", "ambiguous"
    )
    predictions_by_id = {
        doc_id: (lang, ambiguous) for doc_id, lang, ambiguous in predictions
    }
    assert len(predictions) == 82 + len(EDGE_CASE_DOCUMENTS)
    assert all(
        predictions_by_id[doc_id] == (lang, False) for doc_id, _, lang in rows[320:]
    )
    assert predictions_by_id[600][1]
    assert {doc_id for doc_id, lang, _ in predictions if lang == "und"} == {
        601,
        9001,
        9002,
        9003,
    }


def test_handles_single_language_unlabelled_and_empty_input(spark, tmp_path):
    model = language.train_language_model(
        make_df(spark, [(1, "only this", "xx")], LABELLED_SCHEMA)
    )
    assert collect_sorted(
        language.predict_languages(make_documents_df(spark, [(2, "other")]), model)
    ) == [(2, "xx", 1.0, False)]
    unlabelled = document_languages(
        spark, write_documents(tmp_path / "some", [(1, "text")])
    )
    assert collect_sorted(unlabelled, "lang_pred", "score") == [("und", 0.0)]
    assert (
        document_languages(spark, write_documents(tmp_path / "none", [])).collect()
        == []
    )
