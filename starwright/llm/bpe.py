"""Byte-level BPE: encode by shuffling the corpus's distinct words, and decode with a vocabulary lookup."""

import json
from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.batches import lengths_to_offsets
from starwright.llm.pretokens import pretoken_splitter
from starwright.llm.word_blocks import BLOCK_BYTES, Positions, WordBlocks
from starwright.sources import filesystem
from starwright.sources.scratch import materialize, eager_shuffle_cleanup

Ranks = Mapping[bytes, int]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    lines = filesystem.read_text(spark, path).splitlines()
    return {
        b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def encode(
    documents_df: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode each document's full text as token ``ids``, without special tokens.

    Pre-tokens are exploded and shuffled by word, each distinct word in the corpus is encoded once, its ids
    are joined back, and every document is reassembled by position (see :mod:`word_blocks`).

    Return one row with ``doc_id`` and ``ids`` per input row, even if ids or rows are null or duplicated.
    Null or empty text produces no ids. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ranks = broadcast_ranks.value
        for batch in batches:
            ids = [
                merge_bytes(word, token_ranks)
                for word in batch["word"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {"word": batch["word"], "value": pa.array(ids, pa.list_(pa.int32()))}
            )

    with eager_shuffle_cleanup(spark):
        blocks = WordBlocks(documents_df, pretoken_splitter(), block_bytes=block_bytes)
        # Repartition by the join key so both sides of the join reuse one shuffle.
        words_df = blocks.words().select("block", "slot", "word").repartition("word")
        vocabulary_df = words_df.dropDuplicates(["word"]).mapInArrow(
            encode_words, "word string, value array<int>"
        )
        word_ids_df = materialize(
            words_df.join(vocabulary_df, "word", "left").drop("word"), "word-ids"
        )
    return blocks.reassemble(
        word_ids_df,
        lambda positions, ids: {"ids": assemble_token_ids(positions, ids)},
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the corresponding bytes, and keep all other columns.

    Bytes are returned because a partial sequence can end mid-character; cast to string to get text. A null or
    empty ``ids`` array decodes to empty bytes, and a null or unknown id makes the row's result null.

    The lookup table's size depends only on the vocabulary, so every task gets a copy indexed by id.
    The map-side lookup preserves token order and avoids a shuffle. It runs in the JVM because, directly after
    :func:`encode`, a second Python worker per task would hold another copy of all ids and bytes.
    """
    tokens_by_id = {rank: b64encode(token).decode() for token, rank in ranks.items()}
    tokens_json = json.dumps(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id, default=0) + 1)]
    )
    # array_join only accepts strings. Casting to string and back preserves all bytes, even for incomplete characters.
    token_lookup = F.from_json(F.lit(tokens_json), "array<binary>").cast(
        "array<string>"
    )
    tokens = F.transform(
        F.coalesce("ids", F.array()),
        lambda token_id: F.get(token_lookup, token_id.try_cast("int")),
    )
    decoded = F.when(
        ~F.exists("decoded", F.isnull), F.array_join("decoded", "").cast("binary")
    )
    return (
        encoded_df.drop("decoded")
        .withColumn("decoded", tokens)
        .withColumn("decoded", decoded)
        .drop("ids")
    )


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token as ids by merging adjacent pairs, lowest rank first and leftmost first on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. An end offset of 0 marks a segment merged into its left neighbor.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def assemble_token_ids(positions: Positions, word_ids: pa.ListArray) -> pa.ListArray:
    """Concatenate the token ids of each document's words in order."""
    ids_by_position = word_ids.take(positions.slots)
    return pa.ListArray.from_arrays(
        ids_by_position.offsets.take(lengths_to_offsets(positions.lengths)),
        ids_by_position.values,
    )
