r"""The pieces that byte-level BPE encodes one by one: the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on its neighbours. So all starts of a batch are found at once,
by comparing arrays, and no Python object is made per piece.
"""

import sys
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex

from starwright.llm.batches import to_code_points, lengths_to_offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def pretoken_splitter() -> Callable[[pa.Array], pa.ListArray]:
    """A function for tasks that gives the pre-tokens of each text, in order. Put together they are the text again."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, characters):
            classes[run.start() : run.end()] = kind
    return partial(_split_pretokens, classes)


def _split_pretokens(classes: np.ndarray, texts: pa.Array) -> pa.ListArray:
    strings = texts.to_pylist()
    joined = "".join(strings)
    text_bounds = lengths_to_offsets([len(text) for text in strings])
    bounds = np.flatnonzero(
        _boundary_mask(classes, to_code_points(joined), text_bounds)
    )

    data = joined.encode() + b" "
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
        bounds
    ].astype(np.int32)
    pretokens = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(bounds, text_bounds), pretokens)


def _boundary_mask(
    classes: np.ndarray, points: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Whether a pre-token starts at each character, followed by True for the end."""
    kinds = classes.take(points)
    is_text_bound = np.zeros(len(points) + 1, bool)
    is_text_bound[text_bounds] = True
    is_bound = is_text_bound.copy()
    is_bound[1:-1] |= kinds[1:] != kinds[:-1]

    # White space gives up its last character if more text follows. A plain space then leads that text.
    is_space = kinds == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_bound[1:-1])
    is_bound[last_spaces] = True
    is_bound[last_spaces + 1] = points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((points == ord("'")) & is_bound[:-1])
    for ending in _CONTRACTIONS:
        found = apostrophes
        for step, letter in enumerate(ending, 1):
            found = found[~is_text_bound[found + step]]
            found = found[points[found + step] == ord(letter)]
        is_bound[found + 1] = False
        is_bound[found + 1 + len(ending)] = True
    return is_bound
