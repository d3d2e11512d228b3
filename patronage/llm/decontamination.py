"""Benchmark contamination detection using approximate substring matching.

An item allowed ``k`` edits is split into ``k + 1`` seeds, so any occurrence contains at least one seed exactly.
An Aho-Corasick automaton finds the seeds of all items in a single pass. Each hit is first verified together with
its adjacent seed, where the same pigeonhole argument allows just one edit (Navarro and Baeza-Yates, 1999), and
only then against the whole item. Neither filter produces false negatives, and no document text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import split_batches_by_text_size
from patronage.llm.corpus import (
    select_keyed_texts,
    select_texts,
    total_bytes,
    exclude_documents,
)
from patronage.llm.myers import WORD_BITS, find_best_match, min_edit_distances
from patronage.llm.ragged import lengths_to_offsets, ranges, slice_by_budget
from patronage.operators.joins import union_by_name
from patronage.runtime import materialize_table

_HITS_PER_BATCH = 16_384
# The first verification compares code points modulo this value, which can cause false positives but no false negatives.
_ALPHABET_SIZE = 128
_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "item_chars", "end")


def normalise(text: str | None) -> str:
    """Normalise text for comparison by case folding and collapsing whitespace."""
    return " ".join((text or "").casefold().split())


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row per match between a row of ``docs`` and an item of ``benchmark`` (``item_id``, ``text``).

    An item matches if, after `normalise`, a substring of the document is within ``floor(error_rate * item_chars)``
    edits of it. Output columns are ``doc_id``, ``item_id``, the minimum edit ``distance``, ``item_chars`` and the
    ``end`` offset of the first best match in the normalised text. Null or blank texts and items never match.
    Short items match wherever they occur, so exclude items that are common phrases.

    The benchmark is sent to tasks in blocks of about ``block_bytes``, with one corpus scan per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    num_blocks = max(math.ceil(total_bytes(benchmark) / block_bytes), 1)
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    block_matches = []
    for block in range(num_blocks):
        block_items = [
            tuple(item)
            for item in items.where(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
            ).collect()
        ]
        block_matches.append(
            materialize_table(
                select_texts(docs).mapInArrow(
                    partial(_search_batches, block_items, error_rate), schema
                )
            )
        )
    return union_by_name(*block_matches)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted ``item_ids`` and their minimum ``distance`` for each input row.

    Matches are aggregated by id, with all null ids treated as one group.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, error_rate)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("distance"),
        )
    )
    joined = docs.select("doc_id").join(
        matches_by_doc, F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    )
    item_ids = F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")
    return joined.select(
        "doc_id",
        F.col("distance").isNotNull().alias("contaminated"),
        item_ids,
        "distance",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Remove documents matched by `find_benchmark_matches`, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are evaluated individually.
    """
    return exclude_documents(
        docs, find_benchmark_matches(select_keyed_texts(docs), benchmark, error_rate)
    )


def _search_batches(
    items: Sequence[tuple[int, str]],
    error_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ids_by_text = defaultdict(list)
    for item_id, text in items:
        if pattern := normalise(text):
            ids_by_text[pattern].append(item_id)
    if not ids_by_text:
        return
    matcher = _FuzzyMatcher(list(ids_by_text), error_rate)
    for batch in split_batches_by_text_size(batches):
        doc_ids, texts = batch["doc_id"].to_pylist(), [
            normalise(text) for text in batch["text"].to_pylist()
        ]
        rows = [
            (doc_ids[row_idx], item_id, distance, len(pattern), end)
            for row_idx, pattern, distance, end in matcher.matches(texts)
            for item_id in ids_by_text[pattern]
        ]
        if rows:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                _MATCH_COLUMNS,
            )


class _FuzzyMatcher:
    """Approximate matcher for distinct, non-empty patterns. Adjacent seeds are verified in groups of up to three."""

    def __init__(self, patterns: Sequence[str], error_rate: float) -> None:
        self._patterns = patterns
        self._budgets = [int(len(pattern) * error_rate) for pattern in patterns]
        groups, postings_by_seed = [], defaultdict(list)
        for pattern_idx, (pattern, max_edits) in enumerate(
            zip(patterns, self._budgets, strict=True)
        ):
            offsets = _even_split_offsets(len(pattern), max_edits + 1)
            for first, stop in pairwise(
                _even_split_offsets(max_edits + 1, max((max_edits + 1) // 2, 1))
            ):
                for start, end in pairwise(offsets[first : stop + 1]):
                    postings_by_seed[pattern[start:end]].append(
                        (len(groups), end - offsets[first])
                    )
                groups.append(
                    (
                        pattern_idx,
                        offsets[first],
                        min(offsets[stop] - offsets[first], WORD_BITS),
                        stop - first - 1,
                    )
                )

        self._pattern, self._offset, self._length, self._edits = np.array(groups).T
        self._equal = np.zeros((len(groups), _ALPHABET_SIZE), np.uint64)
        symbols = _encode_symbols(
            "".join(
                patterns[pattern_idx][start : start + length]
                for pattern_idx, start, length, _ in groups
            )
        )
        bit_masks = np.uint64(1) << ranges(0, self._length).astype(np.uint64)
        np.bitwise_or.at(
            self._equal,
            (np.repeat(np.arange(len(groups)), self._length), symbols),
            bit_masks,
        )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings_by_seed):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()
        # A seed can occur in many groups. Each posting stores the group and the seed's end offset within it.
        self._use_offsets = lengths_to_offsets(
            [len(postings) for postings in postings_by_seed.values()]
        )
        self._use_group, self._use_end = np.array(
            list(chain.from_iterable(postings_by_seed.values()))
        ).T

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, pattern, minimum edit distance, end offset) for each match within the edit limit."""
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        candidates = defaultdict(set)
        for hit_end, pattern_idx, start in self._promising_hits("\n".join(texts)):
            row_idx = np.searchsorted(offsets, hit_end) - 1
            for *key, position in np.unique(
                np.column_stack([row_idx, pattern_idx, start - offsets[row_idx]]),
                axis=0,
            ).tolist():
                candidates[tuple(key)].add(position)
        for (row_idx, pattern_idx), starts in candidates.items():
            pattern, max_edits = self._patterns[pattern_idx], self._budgets[pattern_idx]
            window_matches = []
            for low, high in _merge_intervals(
                (max(start - max_edits, 0), start + len(pattern) + max_edits)
                for start in starts
            ):
                distance, end = find_best_match(pattern, texts[row_idx][low:high])
                window_matches.append((distance, low + end))
            if min(window_matches)[0] <= max_edits:
                yield row_idx, pattern, *min(window_matches)

    def _promising_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield end offsets, pattern indices and implied pattern starts for seed hits that pass group verification."""
        symbols = _encode_symbols(text)
        hits = self._automaton.iter(text)
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, _HITS_PER_BATCH)), np.int64
            )
        ):
            ends = hit_batch[::2] + 1
            seed_ids = hit_batch[1::2]
            counts = self._use_offsets[seed_ids + 1] - self._use_offsets[seed_ids]
            for chunk in slice_by_budget(counts, _HITS_PER_BATCH):
                posting_idx = ranges(self._use_offsets[seed_ids[chunk]], counts[chunk])
                end = np.repeat(ends[chunk], counts[chunk])
                group_idx = self._use_group[posting_idx]
                start = end - self._use_end[posting_idx]
                lengths = self._length[group_idx]
                max_edits = self._edits[group_idx]
                windows = symbols.take(
                    start
                    - max_edits
                    + np.arange((lengths + 2 * max_edits).max())[:, None],
                    mode="clip",
                )
                is_candidate = (
                    min_edit_distances(self._equal[group_idx, windows], lengths)
                    <= max_edits
                )
                yield end[is_candidate], self._pattern[group_idx[is_candidate]], (
                    start - self._offset[group_idx]
                )[is_candidate]


def _encode_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % _ALPHABET_SIZE).astype(
        np.uint8
    )


def _even_split_offsets(length: int, num_parts: int) -> list[int]:
    return [length * part // num_parts for part in range(num_parts + 1)]


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent intervals into a sorted list of disjoint intervals."""
    merged: list[list[int]] = []
    for low, high in sorted(intervals):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged
