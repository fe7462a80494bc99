"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size. It bounds the rows per slice when texts are empty.
ROW_BYTES = 128


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def get_segment_ids(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose total weight, excluding the last item, is below ``limit``."""
    return pairwise(
        find_run_boundaries(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries into chunks with about ``target_bytes`` of ``text``, which must not be null."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, target_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches sorted by ``key`` into tables of about ``target_rows`` rows without splitting a group.

    The caller must ensure that group sizes are bounded.
    """
    pending_batches, row_count = [], 0
    for batch in batches:
        row_count += batch.num_rows
        split_index = (
            find_run_boundaries(batch[key].to_numpy())[-2]
            if row_count > target_rows and batch.num_rows
            else 0
        )
        if split_index:
            yield pa.Table.from_batches([*pending_batches, batch.slice(0, split_index)])
            pending_batches = []
            row_count = batch.num_rows - split_index
        pending_batches.append(batch.slice(split_index))
    if row_count:
        yield pa.Table.from_batches(pending_batches)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array into an Arrow binary array with one value per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
