"""End-to-end tests for the corpus pipeline. The card number is a dummy test value."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starwright.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_file
from starwright.sources.filesystem import read_text
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, write_documents, random_text

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo the pseudonyms")

CARD_NUMBER = "4111111111111111"


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = random_text(0, 30)
    long_text = random_text(5, 300)
    rows = [
        (1, f"{random_text(1, 80)}\n{footer}"),
        (2, f"{random_text(2, 80)}\n{footer}!"),
        (3, random_text(3, 80).replace(" ", "### ")),
        (4, f"{random_text(4, 80)} {CARD_NUMBER}"),
        (5, long_text),
        (6, long_text.title()),
        (7, random_text(7, 80)),
        (7, random_text(7, 80)),
        (None, random_text(8, 80)),
    ]
    chunks = corpus_pipeline.run(
        spark, write_documents(tmp_path, rows + EDGE_CASE_DOCUMENTS)
    )

    tokenizer = Tokenizer.from_str(
        read_text(spark, resolve_tokenizer_file(PACKING_TOKENIZER))
    )
    token_ids_by_doc = {}
    for doc_id, _, chunk in collect_sorted(chunks, "doc_id", "start", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    prefix, pseudonym = texts.pop(4).rsplit(" ", 1)
    assert (
        prefix == random_text(4, 80)
        and pseudonym != CARD_NUMBER
        and len(pseudonym) == len(CARD_NUMBER)
    )
    unchanged = {doc_id: dict(rows)[doc_id] for doc_id in (1, 5, 7, None)}
    assert texts == {**unchanged, 2: random_text(2, 80)}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
