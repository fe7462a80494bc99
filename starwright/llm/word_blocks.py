"""Process each distinct word of a corpus once, then map the results back to the word positions.

One row per position would be many times the size of the text, and a word such as "the" would cause heavy
key skew, so words are dictionary-encoded before any shuffle. A *block* of adjacent documents stores a dictionary
of its distinct words and, for each position, a *slot*: the word's index in that dictionary. Only the dictionaries
are exploded and shuffled. A word has one row per block regardless of frequency, and positions are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    ROW_BYTES,
    lengths_to_offsets,
    pack_binary,
    split_by_weight,
    slice_text_batches,
)
from starwright.llm.documents import sanitize_text
from starwright.operators.joins import get_shuffle_partitions
from starwright.sources.scratch import materialize_bucketed

BLOCK_BYTES = 32 << 20
_POSITIONS_PER_BATCH = 1 << 18
_STORED_SCHEMA = "words array<string>, counts array<int>, doc_ids array<{}>, lengths array<int>, slots binary"

Splitter = Callable[[pa.Array], pa.ListArray]


class Positions(NamedTuple):
    """Dictionary-encoded documents: their IDs, their word counts, and the slot of every word in order."""

    doc_ids: pa.Array
    lengths: np.ndarray
    slots: np.ndarray

    def pieces(self) -> Iterator["Positions"]:
        """Yield the documents in smaller batches."""
        offsets = lengths_to_offsets(self.lengths)
        for start, end in split_by_weight(self.lengths + 1, _POSITIONS_PER_BATCH):
            yield Positions(
                self.doc_ids[start:end],
                self.lengths[start:end],
                self.slots[offsets[start] : offsets[end]],
            )


class Block(NamedTuple):
    """The word dictionary, encoded positions and non-text columns of a group of documents."""

    words: pa.Array
    positions: Positions
    rows: pa.Table


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], split: Splitter, block_bytes: int
) -> Iterator[Block]:
    """Split a task's documents into words and group them into blocks of about ``block_bytes`` of text."""
    metadata_batches = []
    word_lists = []
    buffered_bytes = 0

    def flush_block() -> Block:
        table = pa.Table.from_batches(metadata_batches)
        lengths = np.concatenate(
            [word_list.value_lengths().to_numpy() for word_list in word_lists]
        )
        encoded = pa.chunked_array(
            [word_list.flatten() for word_list in word_lists]
        ).dictionary_encode()
        metadata_batches.clear()
        word_lists.clear()
        words = (
            encoded.chunks[-1].dictionary if len(encoded) else pa.array([], pa.string())
        )
        slots = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        ).to_numpy()
        return Block(
            words, Positions(table["doc_id"].combine_chunks(), lengths, slots), table
        )

    for batch in slice_text_batches(batches):
        metadata_batches.append(batch.drop_columns("text"))
        word_lists.append(split(batch["text"]))
        buffered_bytes += batch["text"].nbytes + ROW_BYTES * batch.num_rows
        if buffered_bytes >= block_bytes:
            yield flush_block()
            buffered_bytes = 0
    if metadata_batches:
        yield flush_block()


class WordBlocks:
    """A corpus stored as dictionary-encoded blocks. Only documents matching ``counted`` contribute to word counts."""

    def __init__(
        self,
        documents: DataFrame,
        split: Splitter,
        counted: Column | None = None,
        block_bytes: int = BLOCK_BYTES,
    ):
        is_counted = (
            F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
        )
        texts = documents.select("doc_id", sanitize_text(), is_counted.alias("counted"))
        self._id_type = texts.schema["doc_id"].dataType.simpleString()
        blocks = texts.mapInArrow(
            partial(_serialize_blocks, split, block_bytes),
            _STORED_SCHEMA.format(self._id_type),
        )
        blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
        self._table = materialize_bucketed(
            blocks_with_id, "word-blocks", "block", get_shuffle_partitions(documents)
        )

    def words(self) -> DataFrame:
        """Return one row per ``block`` and ``word``, with the word's ``slot`` and ``count`` in that block."""
        exploded = self._table.select(
            "block",
            F.posexplode(F.arrays_zip("words", "counts")).alias("slot", "entry"),
        )
        return exploded.selectExpr(
            "block", "slot", "entry.words AS word", "entry.counts AS count"
        )

    def reassemble(
        self,
        values: DataFrame,
        assemble: Callable[[Positions, pa.Array], dict],
        schema: str,
    ) -> DataFrame:
        """Map the ``value`` of every ``block`` and ``slot`` back to the documents.

        ``assemble`` receives the positions of a batch of documents and their block's values in slot order, and
        returns the ``schema`` columns for that batch. The result starts with ``doc_id`` in its original type.
        """

        def assemble_block(block: pa.Table, block_values: pa.Table) -> pa.Table:
            pa.default_memory_pool().release_unused()
            values_by_slot = (
                block_values["value"]
                .take(pc.sort_indices(block_values["slot"]))
                .combine_chunks()
            )
            byte_planes = np.frombuffer(
                block["slots"][0].as_buffer(), np.uint8
            ).reshape(4, -1)
            slots = np.stack(byte_planes, axis=1).view("<i4").ravel()
            positions = Positions(
                block["doc_ids"][0].values, block["lengths"][0].values.to_numpy(), slots
            )
            columns = (
                {"doc_id": batch.doc_ids, **assemble(batch, values_by_slot)}
                for batch in positions.pieces()
            )
            return pa.Table.from_batches(map(pa.record_batch, columns))

        blocks = self._table.select("block", "doc_ids", "lengths", "slots").groupBy(
            "block"
        )
        cogrouped = blocks.cogroup(
            values.select("block", "slot", "value").groupBy("block")
        )
        return cogrouped.applyInArrow(
            assemble_block, f"doc_id {self._id_type}, {schema}"
        )


def _serialize_blocks(
    split: Splitter, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. For better compression, frequent words get low slots, stored as byte planes."""
    for words, positions, metadata in split_into_blocks(batches, split, block_bytes):
        is_counted = np.repeat(metadata["counted"].to_numpy(), positions.lengths)
        counts = np.zeros(len(words), np.int32)
        np.add.at(counts, positions.slots[is_counted], np.int32(1))
        word_counts = pa.table({"count": counts, "word": words})
        order = pc.sort_indices(
            word_counts, [("count", "descending"), ("word", "ascending")]
        ).to_numpy()
        new_slots = np.empty(len(words), "<i4")
        new_slots[order] = np.arange(len(words))
        byte_planes = b"".join(
            plane[positions.slots].tobytes()
            for plane in new_slots.view(np.uint8).reshape(-1, 4).T
        )

        arrays = {
            "words": words.take(order),
            "counts": counts[order],
            "doc_ids": positions.doc_ids,
            "lengths": positions.lengths,
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                **columns,
                "slots": pack_binary(
                    np.frombuffer(byte_planes, np.uint8),
                    np.array([0, len(byte_planes)]),
                ),
            }
        )
