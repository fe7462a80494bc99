"""Vectorized Hamming distance search over 64-bit fingerprints.

Fingerprints are bit-sliced: for each block of 64, word ``b`` holds bit ``b`` of every fingerprint, one per *lane*.
A single XOR compares one query bit with the whole block, and the 64 distances accumulate in bit-sliced counters.
"""

from collections.abc import Iterator

import numpy as np

from starwright.llm.batches import get_segment_positions, split_by_weight

_ALL_LANES = np.uint64(2**64 - 1)
_LANE_PREFIX_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit and one column per block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, start_indices: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within ``radius``, comparing fingerprint ``i`` with those from ``start_indices[i]`` to ``i - 1``."""
    planes = to_bit_planes(fingerprints)
    row_indices = np.flatnonzero(start_indices < np.arange(len(start_indices)))
    block_counts = (row_indices - 1) // 64 - start_indices[row_indices] // 64 + 1
    for start, end in split_by_weight(block_counts, _BLOCKS_PER_BATCH):
        query_indices = np.repeat(row_indices[start:end], block_counts[start:end])
        blocks = start_indices[query_indices] // 64 + get_segment_positions(
            block_counts[start:end]
        )
        low, high = (
            (bound - 64 * blocks).clip(0, 64)
            for bound in (start_indices[query_indices], query_indices)
        )
        pair_indices, match_masks = _scan(
            planes,
            fingerprints[query_indices],
            blocks,
            _LANE_PREFIX_MASKS[low] | ~_LANE_PREFIX_MASKS[high],
            radius,
        )
        match_indices, lanes = np.nonzero(_unpack_bits(match_masks))
        yield query_indices[pair_indices[match_indices]], 64 * blocks[
            pair_indices[match_indices]
        ] + lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _scan(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    excluded_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, block) pairs with matches within the radius, and bitmasks of the matching lanes.

    ``excluded_lanes`` masks the lanes that are ruled out. The counters are initialized so that they overflow into
    this mask as soon as a distance exceeds the radius.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_LANES * (initial_count >> i & 1))
        for i in range(counter_bits)
    ]
    pair_indices = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ (queries >> plane & 1) * _ALL_LANES
            for plane in (bit, bit + 1)
        )
        # A carry-save adder sums two difference planes at once, so only one carry has to propagate.
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            counters[0] & partial_sum | diff_a & diff_b,
        )
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        excluded_lanes = excluded_lanes | carry

        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(excluded_lanes != _ALL_LANES)
            pair_indices, queries, blocks, excluded_lanes = (
                pair_indices[active],
                queries[active],
                blocks[active],
                excluded_lanes[active],
            )
            counters = [counter[active] for counter in counters]
            if not active.size:
                break
    return pair_indices, ~excluded_lanes
