"""Vectorised text utilities for the Arrow record batches that Spark tasks receive."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from patronage.llm.ragged import lengths_to_offsets, slice_by_budget

# Intermediate arrays take roughly 30 times as much memory as the input text.
BATCH_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``max_bytes`` of text."""
    for batch in batches:
        for row_slice in slice_by_budget(byte_lengths(batch["text"]) + 1, max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, min_rows: int = 500_000
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key_col`` into tables of about ``min_rows`` rows, keeping equal keys together."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            table = pa.Table.from_batches(buffered)
            keys = np.asarray(table[key_col])
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield table[:last_group_start]
                buffered = table[last_group_start:].to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each value, or 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0), np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all values as a flat byte array with per-value offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets, without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array (a Spark array column) from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[np.asarray(word_lists.offsets)],
    )


def dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, with one code per distinct value."""
    return np.asarray(values.dictionary_encode().indices)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across tasks."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[np.asarray(encoded.indices)]


def gram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in an array of unsigned values."""
    hashes = np.zeros(max(len(values) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        hashes += values[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
