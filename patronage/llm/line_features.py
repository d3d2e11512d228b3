"""Line-level features that distinguish prose from low-quality text in any whitespace-delimited language."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.batches import (
    byte_lengths,
    flatten_bytes,
    split_words,
    dictionary_encode,
)
from patronage.llm.ragged import lengths_to_offsets, offsets_to_row_indices

# ASCII character classes. Any other ASCII character is a symbol, and non-ASCII bytes form a final class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    ":;'\"()-",
)
_UPPER = 1
_STOP = 4
_SYMBOL = len(_CHAR_CLASSES)
_BEYOND_ASCII = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (index for index, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
            _SYMBOL,
        )
        for code in range(128)
    ]
    + [_BEYOND_ASCII] * 128,
    np.uint8,
)
_SHORT_WORD, _LONG_WORD = 3, 20


class LineFeatures(NamedTuple):
    """The feature vector and byte length of each line, and each document's offset into the lines."""

    measures: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract features for the non-blank lines of each text. A null or blank text is treated as one empty line."""
    doc_lines = pc.split_pattern(pc.ascii_trim_whitespace(texts.fill_null("")), "\n")
    lines = pc.ascii_trim_whitespace(doc_lines.flatten())
    offsets = np.asarray(doc_lines.offsets)
    keep_mask = byte_lengths(lines) > 0
    keep_mask[offsets[:-1]] = True
    lines = lines.filter(keep_mask)
    offsets = lengths_to_offsets(keep_mask)[offsets]
    columns = [
        *_extract_char_features(lines),
        *_extract_word_features(lines),
        _flag_duplicates(offsets_to_row_indices(offsets), dictionary_encode(lines)),
    ]
    return LineFeatures(
        np.column_stack(columns).astype(np.float32), byte_lengths(lines), offsets
    )


def _extract_char_features(lines: pa.Array) -> list[np.ndarray]:
    """Return each line's log length, character class ratios, and whether it starts and ends like a sentence."""
    content, offsets = flatten_bytes(lines)
    lengths = np.diff(offsets)
    classes = _CHAR_CLASS_BY_BYTE[content]
    n_classes = _BEYOND_ASCII + 1
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + classes,
        minlength=len(lines) * n_classes,
    ).reshape(-1, n_classes)
    classes = np.append(classes, _SYMBOL)
    boundary_flags = (lengths > 0) & (classes[offsets[:-1]] == _UPPER), (
        lengths > 0
    ) & (classes[offsets[1:] - 1] == _STOP)
    return [np.log1p(lengths), *(counts.T / np.maximum(lengths, 1)), *boundary_flags]


def _extract_word_features(lines: pa.Array) -> list[np.ndarray]:
    """Return mean log word length and ratios of one-letter, short, long, repeated and consecutively repeated words."""
    words, offsets = split_words(lines)
    line_idx = offsets_to_row_indices(offsets)
    sizes = byte_lengths(words)
    codes = dictionary_encode(words)
    repeats_previous = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(line_idx, prepend=-1) == 0
    )
    is_repeat = _flag_duplicates(line_idx, codes)
    is_short = sizes <= _SHORT_WORD
    features = (
        np.log1p(sizes),
        sizes == 1,
        is_short,
        sizes > _LONG_WORD,
        is_repeat & is_short,
        is_repeat & ~is_short,
        repeats_previous,
    )
    return [
        np.bincount(line_idx, feature, len(lines)) / np.maximum(np.diff(offsets), 1)
        for feature in features
    ]


def _flag_duplicates(groups: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the codes that already occurred earlier in their group."""
    # Dictionary indices are assigned in order of first appearance, so only a new value raises the running maximum.
    running_max = np.maximum.accumulate(
        dictionary_encode(pa.array(groups << 32 | codes))
    )
    return np.diff(running_max, prepend=-1) == 0
