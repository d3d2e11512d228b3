"""Exact substring deduplication by super-k-mer partitioning: remove word sequences found in an earlier document.

A window's minimiser is the smallest hash among its short word n-grams, so identical windows have the same minimiser
and adjacent windows usually do too. Each run of windows sharing a minimiser (a super-k-mer) is shuffled to the
minimiser's bucket as one string, so a word is shuffled about three times instead of once per window (Deorowicz et al.,
2015). Each bucket sorts its windows and compares the actual words, so hash collisions cannot affect the result.

Bucket skew is reduced in two ways. Identical super-k-mers are deduplicated across a batch's documents before the
shuffle. If sampling shows that a bucket is still skewed, its windows are redistributed over all buckets by the hash
of the full window.

A batch's output for one bucket is compressed as a single shuffle block. Larger corpora have more buckets and
therefore smaller blocks, so all blocks share a compression dictionary.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    split_batches_by_text_size,
    gram_hashes,
    build_list_array,
    split_words,
    hash_strings,
    dictionary_encode,
)
from patronage.llm.corpus import group_by_partition_id, select_texts, total_bytes
from patronage.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
)
from patronage.llm.varints import pack_triples, unpack_triples
from patronage.runtime import materialize_table

# A bucket is skewed above this multiple of the mean load, estimated by sampling `_SAMPLE_BYTES` of text per bucket.
_SKEW_FACTOR = 3
_SAMPLE_BYTES = 64 << 10
# Skewed buckets beyond this limit each hold under 1 / limit of all windows and are sorted without redistribution.
_MAX_SPREAD_BUCKETS = 1 << 20
# Dictionary size, and the number and length of its training excerpts. These affect compression, never results.
_DICTIONARY_BYTES = 256 << 10
_EXCERPTS = 1500
_EXCERPT_CHARS = 4096
# `places` holds the doc id, word offset and count of each string in `packed`. `settled` holds known duplicate spans.
_SHUFFLE_BLOCK_SCHEMA = (
    "bucket long, windows long, packed binary, places binary, settled binary"
)
_SPAN_SCHEMA = "doc_id long, start long, stop long"
_WORD_AND_SPACE = re.compile(rb"\s*\S+\s*")


@dataclass(frozen=True)
class WindowConfig:
    """Window and minimiser lengths in words, and the target bytes of input text per bucket."""

    words: int = 13
    minimiser_words: int = 3
    bucket_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.minimiser_words <= self.words:
            raise ValueError(
                "minimiser_words must lie between 1 and the words of a window"
            )


def find_duplicate_spans(
    docs: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` of word spans whose windows also occur in a document with a smaller id.

    Spans may overlap. Repeats within a single document do not count, and rows with a null id are ignored.
    """
    return _apply_per_bucket(docs, windows, _Bucket.spans, _SPAN_SCHEMA)


def count_duplicate_windows(
    docs: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return each ``window`` that occurs more than once, with its ``occurrences`` and ``first_doc_id``."""
    return _apply_per_bucket(
        docs,
        windows,
        _Bucket.counts,
        "window string, occurrences long, first_doc_id long",
    )


def remove_duplicate_spans(
    docs: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each text.

    Returns ``doc_id``, ``text``, ``n_words`` and ``n_removed`` for every row. Words are removed along with their
    trailing whitespace; all other text is preserved. Null texts, texts shorter than a window and rows with a null id
    are unchanged. Rows that share an id are treated as copies of the same document.
    """
    spans_df = (
        find_duplicate_spans(docs, windows)
        .groupBy("doc_id")
        .agg(F.collect_list(F.array("start", "stop")).alias("spans"))
    )
    joined_df = select_texts(docs).join(spans_df, "doc_id", "left")
    return joined_df.mapInArrow(
        _remove_spans, "doc_id long, text string, n_words long, n_removed long"
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        n_words = np.diff(split_words(batch["text"])[1])
        n_removed = np.zeros_like(n_words)
        for row in np.flatnonzero(batch["spans"].is_valid()):
            span_bounds = np.minimum(batch["spans"][row].values.flatten(), n_words[row])
            start_counts, stop_counts = (
                np.bincount(bounds, minlength=n_words[row] + 1)
                for bounds in span_bounds.reshape(-1, 2).T
            )
            keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
            texts[row] = b"".join(
                compress(_WORD_AND_SPACE.findall(texts[row]), keep_mask.tolist())
            )
            n_removed[row] = n_words[row] - keep_mask.sum()
        columns = [
            batch["doc_id"],
            pa.array(texts, pa.binary()).view(pa.string()),
            n_words,
            n_removed,
        ]
        yield pa.record_batch(columns, ["doc_id", "text", "n_words", "n_removed"])


def _apply_per_bucket(
    docs: DataFrame,
    windows: WindowConfig,
    bucket_fn: Callable[["_Bucket"], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle super-k-mers in one block per batch and destination bucket, then apply ``bucket_fn`` to each bucket."""
    texts_df = select_texts(docs).dropna()
    router = _build_router(texts_df, windows)
    dictionary = router.dictionary

    def process_bucket(blocks: pa.Table) -> pa.Table:
        return bucket_fn(_Bucket(blocks, windows.words, dictionary))

    blocks_df = texts_df.mapInArrow(router.send, _SHUFFLE_BLOCK_SCHEMA).drop("windows")
    keyed_df = blocks_df.withColumn("bucket", F.col("bucket").cast("int"))
    return group_by_partition_id(keyed_df, "bucket", router.buckets).applyInArrow(
        process_bucket, schema
    )


def _build_router(texts_df: DataFrame, windows: WindowConfig) -> "_Router":
    corpus_bytes = total_bytes(texts_df)
    num_buckets = max(math.ceil(corpus_bytes / windows.bucket_bytes), 1)
    sample_df = materialize_table(
        texts_df.sample(
            min(num_buckets * _SAMPLE_BYTES / max(corpus_bytes, 1), 1.0), seed=0
        )
    )
    router = _Router(windows, num_buckets, dictionary=_train_zstd_dictionary(sample_df))
    loads_df = (
        sample_df.mapInArrow(router.send, _SHUFFLE_BLOCK_SCHEMA)
        .groupBy("bucket")
        .agg(F.sum("windows").alias("load"))
    )
    loads_df = materialize_table(loads_df)
    mean_load = (loads_df.agg(F.sum("load")).first()[0] or 0) / num_buckets
    skewed_df = (
        loads_df.where(F.col("load") > _SKEW_FACTOR * mean_load)
        .orderBy(F.desc("load"))
        .limit(_MAX_SPREAD_BUCKETS)
    )
    return replace(router, crowded=np.asarray(skewed_df.toArrow()["bucket"]))


def _train_zstd_dictionary(sample_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary, returning empty bytes if there is too little training text."""
    excerpts = sample_df.select(F.substring("text", 1, _EXCERPT_CHARS)).take(_EXCERPTS)
    normalized = [b" ".join(text.encode().split()) for (text,) in excerpts]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, normalized, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


@dataclass(frozen=True)
class _Router:
    """Splits documents into super-k-mers and routes them to buckets. ``crowded`` lists the skewed buckets."""

    windows: WindowConfig
    buckets: int
    crowded: Sequence[int] = ()
    dictionary: bytes = b""

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary),
            write_dict_id=False,
        )
        for batch in split_batches_by_text_size(batches):
            words, offsets = split_words(batch["text"])
            rows, first_indices, window_counts, bucket_ids = self._runs(
                hash_strings(words), offsets
            )
            if not len(rows):
                continue
            doc_ids = np.asarray(batch["doc_id"])[rows]
            starts = first_indices - offsets[rows]
            lengths = window_counts + self.windows.words - 1
            super_kmers = _join_words(words, first_indices, lengths)

            # A super-k-mer that occurs in an earlier document in this batch is already a known duplicate.
            codes = dictionary_encode(super_kmers)
            is_duplicate = doc_ids > _group_minimum(codes, doc_ids)[codes]
            send_indices = np.flatnonzero(~is_duplicate)
            send_indices = send_indices[
                np.argsort(bucket_ids[send_indices], kind="stable")
            ]
            occurrences = np.ones(len(rows), np.int64)
            _, unique_indices = np.unique(codes[send_indices], return_index=True)
            occurrences[send_indices[unique_indices]] += np.bincount(
                codes[is_duplicate], minlength=len(unique_indices)
            )

            block_offsets = run_offsets(bucket_ids[send_indices])
            texts = (
                pc.binary_join(
                    build_list_array(super_kmers.take(send_indices), block_offsets),
                    "\n",
                )
                .cast(pa.binary())
                .to_pylist()
            )
            packed_locations = pack_triples(
                np.stack([doc_ids, starts, occurrences])[:, send_indices], block_offsets
            )
            duplicate_spans = np.stack([doc_ids, starts, starts + lengths])[
                :, is_duplicate
            ]
            packed_spans = pack_triples(
                duplicate_spans, np.array([0, is_duplicate.sum()])
            )
            blocks = {
                "bucket": np.append(
                    bucket_ids[send_indices[block_offsets[:-1]]],
                    doc_ids[0] % self.buckets,
                ),
                "windows": np.append(
                    np.add.reduceat(window_counts[send_indices], block_offsets[:-1]), 0
                ),
                "packed": [*map(compressor.compress, texts), None],
                "places": pa.concat_arrays(
                    [packed_locations, pa.nulls(1, pa.binary())]
                ),
                "settled": pa.concat_arrays(
                    [pa.nulls(len(texts), pa.binary()), packed_spans]
                ),
            }
            yield pa.record_batch(blocks)

    def _runs(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row index, first word index, window count and bucket id of each super-k-mer."""
        window_size = self.windows.words
        minimiser_size = self.windows.minimiser_words
        num_buckets = np.uint64(self.buckets)
        rows, first_indices = _window_starts(offsets, window_size)
        ngram_hashes = gram_hashes(hashes, minimiser_size)
        keys = ngram_hashes[first_indices]
        for shift in range(1, window_size - minimiser_size + 1):
            np.minimum(keys, ngram_hashes[shift:][first_indices], out=keys)
        if (
            is_skewed := np.isin((keys % num_buckets).astype(np.int64), self.crowded)
        ).any():
            keys[is_skewed] = gram_hashes(hashes, window_size)[first_indices[is_skewed]]
        run_bounds = run_offsets(rows, keys)
        run_starts = run_bounds[:-1]
        return (
            rows[run_starts],
            first_indices[run_starts],
            np.diff(run_bounds),
            (keys[run_starts] % num_buckets).astype(np.int64),
        )


class _Bucket:
    """The candidate duplicate windows in one bucket, grouped by exact word sequence."""

    def __init__(self, blocks: pa.Table, size: int, dictionary: bytes = b"") -> None:
        self._settled, locations = (
            unpack_triples(blocks[name].combine_chunks())
            for name in ("settled", "places")
        )
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        texts = pa.array(
            map(decompress, blocks["packed"].drop_null().to_pylist()), pa.binary()
        ).view(pa.string())
        self._words, offsets = split_words(pc.split_pattern(texts, "\n").flatten())
        codes = dictionary_encode(self._words).astype(np.uint32)
        super_kmer_ids, first_indices = _window_starts(offsets, size)

        # Sort by hash first to filter out the many unique windows, then sort the remaining candidates by their words.
        _, hash_groups = np.unique(
            gram_hashes(codes, size)[first_indices], return_inverse=True
        )
        is_candidate = (
            np.bincount(hash_groups, locations[2][super_kmer_ids])[hash_groups] > 1
        )
        super_kmer_ids = super_kmer_ids[is_candidate]
        self._first = first_indices[is_candidate]
        window_keys = (
            sliding_window_view(np.pad(codes, (0, size)), size)[self._first]
            .view(f"V{4 * size}")
            .ravel()
        )
        _, self._leaders, self._classes = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        self._doc_ids, starts, self._copies = locations[:, super_kmer_ids]
        self._starts = starts + self._first - offsets[super_kmer_ids]
        self._first_docs = _group_minimum(self._classes, self._doc_ids)
        self._size = size

    def spans(self) -> pa.Table:
        """Return the doc id, start and stop of each run of windows that also occur in an earlier document."""
        is_duplicate = self._doc_ids > self._first_docs[self._classes]
        doc_ids = self._doc_ids[is_duplicate]
        starts = self._starts[is_duplicate]
        run_bounds = run_offsets(doc_ids, starts - np.arange(len(starts)))
        duplicate_spans = np.stack(
            [
                doc_ids[run_bounds[:-1]],
                starts[run_bounds[:-1]],
                starts[run_bounds[1:] - 1] + self._size,
            ]
        )
        return pa.table(
            list(np.hstack([duplicate_spans, self._settled])),
            ["doc_id", "start", "stop"],
        )

    def counts(self) -> pa.Table:
        """Return the text, occurrence count and first doc id of each window that occurs more than once."""
        occurrences = np.bincount(self._classes, self._copies).astype(np.int64)
        texts = _join_words(
            self._words,
            self._first[self._leaders],
            np.full(len(self._leaders), self._size),
        )
        table = pa.table(
            {
                "window": texts,
                "occurrences": occurrences,
                "first_doc_id": self._first_docs,
            }
        )
        return table.filter(occurrences > 1)


def _window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word index of every window that fits within a single row."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return offsets_to_row_indices(lengths_to_offsets(counts)), ranges(
        offsets[:-1], counts
    )


def _join_words(words: pa.Array, first: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        build_list_array(
            words.take(ranges(first, lengths)).cast(pa.string()),
            lengths_to_offsets(lengths),
        ),
        " ",
    )


def _group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, values)
    return min_values
