"""Pack token ids into fixed-length sequences and write them as NumPy shards.

Each shard consists of two files. ``shard-N.ids.npy`` is the token id matrix, with one sequence per row, and can be
memory-mapped. ``shard-N.segments.npz`` describes the document segments in that matrix:

- ``position_ids``: a matrix of the same shape as the ids that restarts at 0 for each segment and is 0 for padding.
- ``row_offsets``: the segments of row ``r`` are those from ``row_offsets[r]`` to ``row_offsets[r + 1]``.
- ``segment_ends``: the cumulative segment lengths within each row.
- ``doc_ids``, ``has_id`` and ``doc_offsets``: each segment's document and its token offset within that document.
"""

import io
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.batches import (
    split_batches_by_text_size,
    byte_lengths,
    flatten_bytes,
    build_list_array,
    hash_strings,
)
from patronage.llm.best_fit import best_fit_decreasing
from patronage.llm.corpus import group_by_partition_id, select_texts, total_bytes
from patronage.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    slice_by_budget,
)
from patronage.llm.storage import (
    create_file,
    list_files,
    resolve_output_folder,
    open_file,
)
from patronage.llm.tokenizing import Tokenizer
from patronage.runtime import materialize_table

_IDS, _SEGMENTS = ".ids.npy", ".segments.npz"
# Memory overhead per segment, excluding its tokens, in equivalent bytes of text.
_SEGMENT_OVERHEAD = 64
_TOKENS_PER_BATCH = 1 << 20
_SEGMENT_SCHEMA = "doc_id long, repeat long, doc_offset long, ids binary"
_MANIFEST_SCHEMA = (
    "shard int, path string, n_sequences long, n_segments long, n_tokens long"
)
_SEQUENCE_SCHEMA = """shard int, sequence long, n_tokens int, id_type string, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""


def write_packed_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize, pack and write a corpus to an empty folder, and return a manifest with one row per shard.

    An EOS token is appended to every document, so a null or empty text yields only that token. Only documents longer
    than ``sequence_length`` are split, into full sequences plus a remainder, and no tokens are dropped. Segments are
    hash-partitioned into shards of about ``shard_bytes`` of text, then packed with best-fit decreasing and padded with
    EOS. Duplicate rows are packed once per occurrence, and rows with a null id are packed like any other.
    """
    if not 0 < sequence_length <= np.iinfo(tokenizer.id_type).max + 1:
        raise ValueError(
            f"sequence_length must be positive, and its positions must fit {tokenizer.id_type.name}"
        )
    folder = resolve_output_folder(docs.sparkSession, folder)
    n_shards = max(math.ceil(total_bytes(docs, _SEGMENT_OVERHEAD) / shard_bytes), 1)
    segments = select_texts(docs).mapInArrow(
        partial(_tokenize_into_segments, tokenizer, sequence_length), _SEGMENT_SCHEMA
    )
    segment_hash = F.xxhash64("doc_id", "repeat", "doc_offset", "ids")
    sharded = segments.withColumns(
        {"draw": segment_hash, "shard": F.pmod(segment_hash, n_shards).cast("int")}
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _write_shard(shard, folder, tokenizer, sequence_length)

    return materialize_table(
        group_by_partition_id(sharded, "shard", n_shards).applyInArrow(
            pack_shard, _MANIFEST_SCHEMA
        )
    )


def _tokenize_into_segments(
    tokenizer: Tokenizer, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.new_encoder()
    # Salt duplicate rows with their occurrence number to spread them across shards. Only identical rows
    # share a counter, so a retried task emits the same segments regardless of input order.
    occurrences: Counter[tuple[int | None, int]] = Counter()
    for batch in split_batches_by_text_size(batches):
        repeats = []
        for key in zip(
            batch["doc_id"].to_pylist(),
            hash_strings(batch["text"].fill_null("")).tolist(),
            strict=True,
        ):
            repeats.append(occurrences[key])
            occurrences[key] += 1
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids.astype(tokenizer.id_type), offsets[1:], tokenizer.end_id)
        offsets = offsets + np.arange(len(offsets))
        segment_counts = -(-np.diff(offsets) // length)
        doc_idx = offsets_to_row_indices(lengths_to_offsets(segment_counts))
        doc_offset = ranges(0, segment_counts) * length
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "repeat": np.array(repeats)[doc_idx],
                "doc_offset": doc_offset,
                "ids": _to_binary_array(
                    ids, np.append(offsets[doc_idx] + doc_offset, len(ids))
                ),
            }
        )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the given element offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _write_shard(
    segments: pa.Table, folder: str, tokenizer: Tokenizer, length: int
) -> pa.Table:
    # Sort deterministically so that a retried task writes identical files.
    segments = segments.sort_by([("draw", "ascending"), ("ids", "ascending")])
    sizes = byte_lengths(segments["ids"]) // tokenizer.id_type.itemsize
    rows = best_fit_decreasing(sizes, length)
    order = np.lexsort((-sizes, rows))
    segments = segments.take(order)
    sizes = sizes[order]
    rows = rows[order]
    row_offsets = run_offsets(rows)
    token_offsets = lengths_to_offsets(sizes)
    ends = token_offsets[1:] - token_offsets[row_offsets[rows]]

    tokens = flatten_bytes(segments["ids"].combine_chunks())[0].view(tokenizer.id_type)
    ids = np.full((len(row_offsets) - 1, length), tokenizer.end_id, tokenizer.id_type)
    position_ids = np.zeros_like(ids)
    position_range = np.arange(length).astype(ids.dtype)
    for row, end, size, start in np.column_stack(
        [rows, ends, sizes, token_offsets[:-1]]
    ).tolist():
        ids[row, end - size : end] = tokens[start : start + size]
        position_ids[row, end - size : end] = position_range[:size]

    path_prefix = f"{folder}/shard-{segments['shard'][0].as_py():08d}"
    with create_file(path_prefix + _SEGMENTS) as file:
        np.savez_compressed(
            file,
            position_ids=position_ids,
            row_offsets=row_offsets,
            segment_ends=ends.astype(np.int32),
            doc_ids=segments["doc_id"].fill_null(0),
            has_id=segments["doc_id"].is_valid(),
            doc_offsets=segments["doc_offset"],
        )
    with create_file(path_prefix + _IDS) as file:
        np.save(file, ids)
    totals = {
        "n_sequences": [len(ids)],
        "n_segments": [len(sizes)],
        "n_tokens": [len(tokens)],
    }
    return pa.table(
        {"shard": segments["shard"][:1], "path": [path_prefix + _IDS], **totals}
    )


def read_packed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of shards into a DataFrame with one row per sequence.

    ``input_ids`` and ``position_ids`` are the matrix rows encoded as little-endian ``id_type`` values.
    ``cu_seqlens`` runs from 0 to ``n_tokens``, and ``doc_ids`` and ``doc_offsets`` have one entry per segment.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_shard(path.removesuffix(_IDS))

    return list_files(spark, f"{folder}/shard-*{_IDS}").mapInArrow(
        read_shards, _SEQUENCE_SCHEMA
    )


def _read_shard(path_prefix: str) -> Iterator[pa.RecordBatch]:
    with open_file(path_prefix + _IDS) as ids_file, open_file(
        path_prefix + _SEGMENTS
    ) as segments_file:
        ids = np.load(ids_file)
        segments = dict(np.load(io.BytesIO(segments_file.read())))
    n_sequences, length = ids.shape
    row_offsets = segments["row_offsets"]
    ends = segments["segment_ends"]
    rows = np.arange(n_sequences + 1)
    sequences = pa.record_batch(
        {
            "shard": np.full(
                n_sequences, int(path_prefix.rpartition("-")[2]), np.int32
            ),
            "sequence": rows[:-1],
            "n_tokens": ends[row_offsets[1:] - 1],
            "id_type": [ids.dtype.name] * n_sequences,
            "input_ids": _to_binary_array(ids, rows * length),
            "position_ids": _to_binary_array(segments["position_ids"], rows * length),
            "cu_seqlens": build_list_array(
                np.insert(ends, row_offsets[:-1], 0), row_offsets + rows
            ),
            "doc_ids": build_list_array(
                pa.array(segments["doc_ids"], mask=~segments["has_id"]), row_offsets
            ),
            "doc_offsets": build_list_array(segments["doc_offsets"], row_offsets),
        }
    )
    for batch_slice in slice_by_budget(np.full(n_sequences, length), _TOKENS_PER_BATCH):
        yield sequences[batch_slice]
