"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import bpe
from starwright.llm.pretokens import pretoken_splitter
from starwright.llm.queries import (
    MULTILINGUAL_RANKS,
    token_round_trip,
    resolve_tokenizer_file,
)
from starwright.llm.word_blocks import WordBlocks
from tests.builders import make_df, collect_sorted
from tests.comparison import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    write_documents,
    random_text,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, resolve_tokenizer_file(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.text("''  \n\t\xa0\x1cstrevlmdS1½.é漢🙂", max_size=14) | st.text(max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenizer_matches_reference_regex(texts):
    assert pretoken_splitter()(pa.array(texts)).to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(word=st.text("aaeehlnorsstté漢", min_size=1, max_size=60))
def test_merge_bytes_matches_tiktoken(ranks, library, word):
    assert bpe.merge_bytes(word.encode(), ranks) == library.encode_ordinary(word)


def test_encode_preserves_token_order_across_blocks(spark, as_if_large, ranks, library):
    rows = [(i, "the " * i + random_text(i, 30)) for i in range(40)]
    encoded = bpe.encode(
        make_documents_df(spark, rows).repartition(5), ranks, block_bytes=1
    )
    assert collect_sorted(encoded) == [
        (doc_id, library.encode_ordinary(text)) for doc_id, text in rows
    ]


def test_frequent_word_is_shuffled_once_per_block(spark):
    blocks = WordBlocks(
        make_documents_df(spark, [(i, " the" * 500) for i in range(20)]),
        pretoken_splitter(),
    )
    words = blocks.words().collect()
    assert len(words) == len({row.block for row in words})
    assert sum(row["count"] for row in words) == 10_000


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:2], []],
    ids=["odd", "no words", "empty"],
)
def test_round_trip_preserves_every_row(spark, tmp_path, library, rows):
    def compute_count_and_digests(text):
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = collect_sorted(token_round_trip(spark, write_documents(tmp_path, rows)))
    assert Counter(actual) == Counter(
        (doc_id, *compute_count_and_digests(text or "")) for doc_id, text in rows
    )


def test_decode_preserves_other_columns_and_returns_null_for_unknown_ids(spark):
    rows = [(1, [1, 0]), (2, []), (3, None), (4, [0, 7]), (5, [None]), (None, [0])]
    decoded = bpe.decode(
        make_df(spark, rows, "row int, ids array<int>"), {b"a": 0, b"\xc3": 1}
    )
    assert collect_sorted(decoded) == [
        (None, b"a"),
        (1, b"\xc3a"),
        (2, b""),
        (3, b""),
        (4, None),
        (5, None),
    ]


def test_decode_avoids_python_udfs_and_shuffles(spark):
    encoded = spark.range(-1, 4).selectExpr("id", "array(id, 2) AS ids")
    decoded = bpe.decode(encoded, {b"\xff": 0, b"\x00\xc3": 2})
    assert not regex.search("Arrow|Python|Exchange", get_query_plan(decoded))
    assert collect_sorted(decoded) == [
        (-1, None),
        (0, b"\xff\x00\xc3"),
        (1, None),
        (2, b"\x00\xc3" * 2),
        (3, None),
    ]
