"""Tests for sequence packing in Hilbert curve order."""

from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from starwright.llm import packing
from starwright.llm.hilbert import compute_hilbert_keys
from starwright.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    resolve_tokenizer_file,
)
from starwright.sources.filesystem import read_text
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    write_documents,
    random_text,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_once_and_fills_all_but_last_sequence(spark, as_if_large):
    tokenizer_path = resolve_tokenizer_file(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_str(read_text(spark, tokenizer_path))
    tokenizer.encode_special_tokens = True
    rows = EDGE_CASE_DOCUMENTS + [
        (i, random_text(i % 20, 5 * (i % 20))) for i in range(60)
    ]
    packed = packing.pack_documents(
        make_documents_df(spark, rows), tokenizer_path, sequence_length=128
    )

    reconstructed_docs, token_ids = [], []
    for chunk in sorted(
        packed.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    ):
        assert divmod(len(token_ids), 128) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length == len(chunk.ids) // 4 <= 128 - chunk.offset
        token_ids += np.frombuffer(chunk.ids, "<u4").tolist()
        if chunk.start + chunk.length == chunk.doc_tokens:
            reconstructed_docs.append((chunk.doc_id, *token_ids[-chunk.doc_tokens :]))
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text in rows
    ]
    assert Counter(reconstructed_docs) == Counter(expected)
    assert len(token_ids) == sum(len(row) - 1 for row in expected)
    assembled_bytes = b"".join(
        ids
        for _, ids in collect_sorted(
            packing.assemble_sequences(packed), "sequence_id", "ids"
        )
    )
    assert np.frombuffer(assembled_bytes, "<u4").tolist() == token_ids


def test_same_topic_documents_are_packed_together(spark):
    rows = [
        (i, f"{random_text(i % 10, 150)} {random_text(1000 + i, 3)}")
        for i in range(200)
    ]
    first_chunks = packing.pack_documents(
        make_documents_df(spark, rows), resolve_tokenizer_file(PACKING_TOKENIZER)
    ).filter("start = 0")
    topics = [
        doc_id % 10
        for *_, doc_id in collect_sorted(
            first_chunks, "sequence_id", "offset", "doc_id"
        )
    ]
    assert sum(previous == current for previous, current in pairwise(topics)) > 150


def test_computes_checksums_and_handles_empty_input(spark, tmp_path):
    chunks = packed_pieces(spark, write_documents(tmp_path / "one", [(5, None)]))
    assert collect_sorted(chunks) == [(5, 0, 1, crc32(bytes(4)), 1, 0, 0)]
    assert packed_pieces(spark, write_documents(tmp_path / "none", [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.pack_documents(
            make_documents_df(spark, []), resolve_tokenizer_file("word_bpe_49k.json")
        )
