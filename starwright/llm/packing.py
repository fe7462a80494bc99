"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed word counts are randomly projected to a few dimensions and mapped to a Hilbert curve
key. The documents are range-sorted by key, concatenated and split at every multiple of the sequence length,
so only the final sequence needs padding.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm.batches import get_segment_ids, pack_binary
from starwright.llm.bpe import assemble_token_ids
from starwright.llm.documents import select_id_and_text
from starwright.llm.hilbert import compute_hilbert_keys
from starwright.llm.pretokens import pretoken_splitter
from starwright.llm.word_blocks import BLOCK_BYTES, Splitter, split_into_blocks
from starwright.operators.ordering import with_running_counts
from starwright.session import small_arrow_batches
from starwright.sources import filesystem
from starwright.sources.scratch import materialize

ID_TYPE = np.dtype("<u4")
_HASHED_FEATURES = 1 << 16
_WORDS_PER_BATCH = 1 << 14

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    separator: int = 0,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize documents and split them into chunks that fill sequences of ``sequence_length`` tokens.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` format; special token strings in the input
    are treated as plain text. Each document is encoded as its token ids followed by ``separator``. Each chunk has
    its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its ``sequence_id``
    and ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers.

    Every input row is packed, including duplicate rows and null or duplicate ids. A null or empty text yields only
    the separator. Documents with the same Hilbert key are ordered by id. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        _validate_byte_level_tokenizer(filesystem.read_text(spark, tokenizer_file))
    )
    tokenize = partial(
        _tokenize_with_hilbert_keys,
        definition,
        pretoken_splitter(),
        separator,
        dimensions,
    )
    encoded = select_id_and_text(documents).mapInArrow(
        tokenize, "doc_id long, key long, count long, ids binary"
    )
    with small_arrow_batches(spark):
        tokenized = materialize(
            encoded.withColumn("row", F.monotonically_increasing_id()), "tokens"
        )

    # Sort without the token ids. Including doc_id in the sort key spreads large groups of duplicates across tasks.
    sort_key = F.struct("key", "doc_id", "count", "row")
    offsets = with_running_counts(tokenized.drop("ids"), [], sort_key).select(
        "row", F.col("count_before").alias("first")
    )

    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("count")
    sequence_ids = F.expr(
        f"sequence(first DIV {sequence_length:d}, (first + count - 1) DIV {sequence_length:d})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
    chunks = tokenized.join(offsets, "row").withColumn(
        "sequence_id", F.explode(sequence_ids)
    )
    return chunks.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.col("count").alias("doc_tokens"),
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        F.substring(
            "ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
        ).alias("ids"),
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Combine chunks from :func:`pack_documents` into ``ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _validate_byte_level_tokenizer(definition: str) -> str:
    """Validate that the tokenizer uses standard byte-level pre-tokenization and return its JSON unchanged."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard
    ):
        raise ValueError(
            "Packing needs a byte-level tokenizer without a normalizer or a prefix space"
        )
    return definition


def _tokenize_with_hilbert_keys(
    definition: Broadcast,
    split: Splitter,
    separator: int,
    dimensions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and Hilbert key. Each distinct word is tokenized and hashed once per block."""
    projection = np.random.default_rng(0).standard_normal(
        (dimensions, _HASHED_FEATURES)
    )
    for words, positions, _ in split_into_blocks(batches, split, BLOCK_BYTES):
        word_token_ids, features = _encode_pretokens(
            Tokenizer.from_str(definition.value), words.cast(pa.binary())
        )
        for batch in positions.pieces():
            token_ids = assemble_token_ids(batch, word_token_ids)
            offsets = token_ids.offsets.to_numpy()
            ids_with_separators = np.insert(
                token_ids.values.to_numpy().astype(ID_TYPE), offsets[1:], separator
            )
            offsets = offsets + np.arange(len(offsets))
            keys = _compute_hilbert_keys(
                batch.lengths, features[batch.slots], projection
            )
            columns = {"doc_id": batch.doc_ids, "key": keys, "count": np.diff(offsets)}
            yield pa.record_batch(
                {**columns, "ids": pack_binary(ids_with_separators, offsets)}
            )


def _encode_pretokens(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the token ids and hashed feature index of each pre-token."""
    tokenize = tokenizer.model.tokenize
    id_lists = []
    features = np.empty(len(words), np.int64)
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words.slice(start, _WORDS_PER_BATCH).to_pylist()
        pretokens = [
            word.decode("latin-1").translate(_BYTE_TO_UNICODE) for word in batch
        ]
        id_lists.append(
            pa.array(
                [[token.id for token in tokenize(word)] for word in pretokens],
                pa.list_(pa.int32()),
            )
        )
        features[start : start + len(batch)] = [
            crc32(word.strip().lower()) for word in batch
        ]
    return (
        pa.chunked_array(id_lists, pa.list_(pa.int32())).combine_chunks(),
        features % _HASHED_FEATURES,
    )


def _compute_hilbert_keys(
    lengths: np.ndarray, features: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert key by projecting the square roots of its relative feature frequencies."""
    cells, counts = np.unique(
        get_segment_ids(lengths) * _HASHED_FEATURES + features, return_counts=True
    )
    doc_idx, features = np.divmod(cells, _HASHED_FEATURES)
    weights = np.sqrt(counts / lengths[doc_idx])
    points = np.column_stack(
        [
            np.bincount(doc_idx, weights * axis[features], len(lengths))
            for axis in projection
        ]
    )
    # The vectors have unit norm, so each coordinate is roughly standard normal and this sigmoid makes it near-uniform.
    uniform_points = 1 / (1 + np.exp(-1.7 * points.clip(-8, 8)))
    bits = min(16, 63 // len(projection))
    return compute_hilbert_keys(uniform_points * 2**bits, bits)
