"""MinHash LSH banding and exact Jaccard similarity over character shingles."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starwright.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    get_segment_ids,
    find_run_boundaries,
)

_EMPTY = np.uint32(2**32 - 1)
_ODD_32 = np.uint32(0x9E3779B1)
_ODD_64 = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    Lines with Jaccard similarity ``s`` share a band with probability about ``1 - (1 - s**rows)**bands``. With the
    defaults, that is 99.8% at the threshold and 99.99% at 0.85. A line shorter than ``shingle_length`` is treated
    as a single shingle.
    """

    threshold: float = 0.8
    shingle_length: int = 8
    bands: int = 16
    rows: int = 5

    def band_keys(self, lines: list[str]) -> np.ndarray:
        """Return 64-bit LSH bucket keys, with one row per line and one column per signature band."""
        signatures = self._signatures(lines).reshape(len(lines), self.rows, self.bands)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * _ODD_64
        for row in range(self.rows):
            keys = (keys ^ signatures[:, row]) * _ODD_64
            keys ^= keys >> 32
        return keys.view(np.int64)

    def similar_pairs(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all line pairs whose exact Jaccard similarity meets the threshold.

        Every pair is compared, so the number of lines must be bounded.
        """
        num_lines = len(lines)
        cells = np.sort(self._exact_cells(lines))
        shingles, line_idx = np.divmod(
            cells[find_run_boundaries(cells)[:-1]], num_lines
        )
        set_sizes = np.bincount(line_idx)
        freqs = np.diff(find_run_boundaries(shingles))

        # Only shingles in two or more lines contribute to intersections. Their incidence matrix gives all overlaps.
        line_idx = line_idx[np.repeat(freqs > 1, freqs)]
        freqs = freqs[freqs > 1]
        overlaps = np.zeros((num_lines, num_lines))
        offsets = lengths_to_offsets(freqs)
        step = max(1, _MATRIX_CELLS // num_lines)
        for start in range(0, len(freqs), step):
            chunk_freqs = freqs[start : start + step]
            incidence = np.zeros((len(chunk_freqs), num_lines), np.float32)
            incidence[
                get_segment_ids(chunk_freqs),
                line_idx[offsets[start] : offsets[start + len(chunk_freqs)]],
            ] = 1
            overlaps += incidence.T @ incidence
        left, right = np.nonzero(
            overlaps / (set_sizes[:, None] + set_sizes - overlaps) >= self.threshold
        )
        return left[left > right], right[left > right]

    def _windows(
        self, lines: list[str]
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Build sliding windows over the concatenated lines.

        Return one shifted code point array per shingle position, the padded line lengths, and the indices of
        windows that cross a line boundary.
        """
        padded = [line.ljust(self.shingle_length, "\n") for line in lines]
        lengths = np.array([len(line) for line in padded])
        ends = np.cumsum(lengths)
        code_points = to_code_points("".join(padded) + "\n" * self.shingle_length)
        shifted = [
            code_points[offset : offset + ends[-1]]
            for offset in range(self.shingle_length)
        ]
        return (
            shifted,
            lengths,
            (ends[:, None] - np.arange(1, self.shingle_length)).ravel(),
        )

    def _signatures(self, lines: list[str]) -> np.ndarray:
        """Compute signatures by one-permutation hashing: hash each shingle once and keep the minimum per bin."""
        num_bins = self.bands * self.rows
        shifted, lengths, invalid_windows = self._windows(lines)
        hashes = np.zeros(len(shifted[0]), np.uint32)
        for code_points in shifted:
            hashes += code_points
            hashes *= _ODD_32
        hashes ^= hashes >> 15
        hashes *= _ODD_32
        cells = np.repeat(np.arange(len(lines)) * num_bins, lengths)
        cells += (hashes >> 16) * np.uint32(num_bins) >> 16
        hashes[invalid_windows] = _EMPTY
        min_hashes = np.full(len(lines) * num_bins, _EMPTY)
        np.minimum.at(min_hashes, cells, hashes)

        # Densify: fill each empty bin from the first non-empty bin in its probe sequence, which all lines share.
        signatures = min_hashes.copy()
        empty_cells = np.flatnonzero(min_hashes == _EMPTY)
        bin_idx = empty_cells % num_bins
        for probe_offsets in self._borrowing:
            signatures[empty_cells] = probed_hashes = min_hashes[
                empty_cells + probe_offsets[bin_idx]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY)
            empty_cells = empty_cells[still_empty]
            bin_idx = bin_idx[still_empty]
        return signatures

    @cached_property
    def _borrowing(self) -> np.ndarray:
        """Relative probe offsets for densification, with one row per attempt and one column per bin."""
        bins = np.arange(self.bands * self.rows)
        return (
            np.random.default_rng(0).permuted(np.tile(bins[:, None], len(bins)), axis=0)
            - bins
        )

    def _exact_cells(self, lines: list[str]) -> np.ndarray:
        """Encode each shingle occurrence as ``code * len(lines) + line_index``, using collision-free codes."""
        shifted, lengths, invalid_windows = self._windows(lines)
        base = int(shifted[0].max()) + 1
        codes = np.zeros(len(shifted[0]), np.int64)
        code_range = 1
        for digits, radix in [
            *((code_points, base) for code_points in shifted),
            (get_segment_ids(lengths), len(lines)),
        ]:
            if code_range * radix >= 2**63:
                codes, code_range = np.unique(codes, return_inverse=True)[1], len(codes)
            codes = codes * radix + digits
            code_range = code_range * radix
        return np.delete(codes, invalid_windows)
