"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxicity usually comes from a few abusive words, while the rest of a text only reflects its topic. The vocabulary
is therefore limited to terms associated with the toxic label, a standard feature selection step for kNN classifiers
(Yang and Pedersen, 1997). Document frequencies are computed over the entire corpus being scored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    split_batches_by_text_size,
    build_string_array,
    flatten_bytes,
    gram_hashes,
    build_list_array,
    split_words,
    hash_strings,
)
from patronage.llm.block_max import BlockMaxIndex, SparseRows
from patronage.llm.corpus import sample_labelled_documents, select_texts
from patronage.llm.fitting import minimize, sigmoid
from patronage.llm.ragged import lengths_to_offsets, offsets_to_row_indices
from patronage.runtime import materialize_table

# Lookup table that maps every non-alphanumeric ASCII byte to a space.
_TERM_BYTES = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)
_NON_ASCII_SEPARATORS = r"[^\pL\pN\pM\x00-\x7F]"
_SKETCH_WORDS, _SKETCH_SIZE = 5, 4
_VECTOR_SCHEMA = "doc_id long, terms array<int>, counts array<int>"
_SCORE_SCHEMA = """doc_id long, score double, terms array<string>,
    evidence array<struct<example_id: long, label: int, cosine: double>>"""


@dataclass(frozen=True)
class TermSelectionConfig:
    """Thresholds for selecting terms associated with toxicity.

    A term must be ``min_lift`` times as frequent in toxic examples as in clean ones, because in a large sample
    even common words show a statistically significant association. ``false_terms`` is the target false discovery rate.
    """

    max_terms: int = 2048
    min_lift: float = 4.0
    false_terms: float = 0.05


@dataclass(frozen=True)
class ToxicityExamples:
    """The selected vocabulary, plus ``doc_id``, ``label``, ``terms`` and ``counts`` for each labelled example."""

    vocabulary: Sequence[str]
    vectors: pa.Table


def build_toxicity_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    config: TermSelectionConfig = TermSelectionConfig(),
) -> ToxicityExamples:
    """Select the vocabulary and examples from documents and their labels (``doc_id`` and a 0/1 ``label``).

    At most ``max_examples`` labelled documents are used, which together with ``max_terms`` bounds the model size.
    Exact and near duplicates are removed; otherwise every word of a heavily duplicated text would appear toxic.
    """
    sample = materialize_table(sample_labelled_documents(docs, labels, max_examples))
    deduplicated = _deduplicate_examples(sample)
    examples = sample.join(
        F.broadcast(docs.sparkSession.createDataFrame(deduplicated)),
        "doc_id",
        "left_semi",
    )
    vocabulary = _select_significant_terms(
        examples, np.asarray(deduplicated["label"]), config
    )
    vectors = (
        _count_terms(examples, vocabulary)
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityExamples(
        vocabulary, vectors.append_column("label", deduplicated["label"])
    )


def score_toxicity(
    docs: DataFrame, examples: ToxicityExamples, neighbours: int = 30, evidence: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``score``, the matched ``terms`` and the nearest examples (``evidence``) for each row.

    Neighbour votes are weighted by inverse cosine distance, then converted to a toxicity probability by a logistic
    model fitted on the examples' leave-one-out votes. Identical texts get identical scores. A text with no
    vocabulary terms, including a null or empty one, has no neighbours and gets the same low score as examples
    with no terms. If there are no examples, every score is 0.
    """
    vectors = materialize_table(_count_terms(docs, examples.vocabulary))
    doc_freqs = np.zeros(len(examples.vocabulary))
    for term_id, doc_count in (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freqs[term_id] = doc_count
    classifier = _KnnClassifier(
        examples, 1 + np.log((1 + vectors.count()) / (1 + doc_freqs)), neighbours
    )
    return vectors.mapInArrow(partial(classifier.score, evidence), _SCORE_SCHEMA)


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric terms, returning the flattened terms and per-text offsets."""
    content, offsets = flatten_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " "))
    )
    return split_words(build_string_array(_TERM_BYTES[content], offsets))


def _count_terms(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return a sparse vector of vocabulary term counts for each row."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_array = pa.array(vocabulary, pa.large_string())
        for batch in split_batches_by_text_size(batches):
            terms, offsets = _split_terms(batch["text"])
            term_ids = np.asarray(pc.index_in(terms, vocab_array).fill_null(-1))
            in_vocab = term_ids >= 0
            pairs, counts = np.unique(
                offsets_to_row_indices(offsets)[in_vocab] << 32 | term_ids[in_vocab],
                return_counts=True,
            )
            offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
            columns = [
                build_list_array(values.astype(np.int32), offsets)
                for values in (pairs & 0xFFFFFFFF, counts)
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", "terms", "counts"]
            )

    return select_texts(docs).mapInArrow(vectorize, _VECTOR_SCHEMA)


def _deduplicate_examples(sample: DataFrame) -> pa.Table:
    """Drop examples that share a MinHash value and label with a lower id. Return ``doc_id`` and ``label`` in id order."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            terms, offsets = _split_terms(batch["text"])
            term_hashes = np.split(hash_strings(terms), offsets[1:-1])
            shingles = (
                gram_hashes(hashes, min(len(hashes), _SKETCH_WORDS)).view(np.int64)
                for hashes in term_hashes
            )
            sketches = pa.array([np.sort(hashes)[:_SKETCH_SIZE] for hashes in shingles])
            yield batch.select(["doc_id", "label"]).append_column("sketch", sketches)

    sketches_df = sample.mapInArrow(
        compute_sketches, "doc_id long, label int, sketch array<long>"
    )
    table = (
        sketches_df.groupBy("doc_id", "label")
        .agg(F.min("sketch").alias("sketch"))
        .toArrow()
        .sort_by("doc_id")
    )
    row_indices = np.asarray(pc.list_parent_indices(table["sketch"]))
    dedup_keys = (
        np.asarray(pc.list_flatten(table["sketch"]))
        ^ np.asarray(table["label"])[row_indices]
    )
    _, first_indices, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    duplicate_rows = row_indices[row_indices > row_indices[first_indices][inverse]]
    return table.select(["doc_id", "label"]).filter(
        ~np.isin(np.arange(len(table)), duplicate_rows)
    )


def _select_significant_terms(
    examples: DataFrame, labels: np.ndarray, config: TermSelectionConfig
) -> list[str]:
    """Select terms overrepresented in toxic examples, using a G-test with Benjamini-Hochberg correction."""
    if len(set(labels)) < 2:
        return []

    def count_docs_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            terms, offsets = _split_terms(batch["text"])
            encoded = terms.dictionary_encode()
            pairs = np.asarray(
                pc.unique(
                    pa.array(
                        offsets_to_row_indices(offsets) << 32
                        | np.asarray(encoded.indices)
                    )
                )
            )
            term_ids, is_toxic = (
                pairs & 0xFFFFFFFF,
                np.asarray(batch["label"])[pairs >> 32] == 1,
            )
            counts = [
                np.bincount(term_ids[mask], minlength=len(encoded.dictionary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [encoded.dictionary.cast(pa.string()), *counts],
                ["term", "toxic", "clean"],
            )

    partial_counts = examples.mapInArrow(
        count_docs_by_label, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    total = F.col("toxic") + F.col("clean")
    toxic_rate = float(labels.mean())
    candidates = materialize_table(
        counts.where((F.col("toxic") > 1) & (F.col("toxic") > total * toxic_rate))
    )

    def llr_component(count_col: str, prior: float) -> Column:
        return F.when(
            F.col(count_col) > 0,
            F.col(count_col) * F.log(F.col(count_col) / (total * prior)),
        ).otherwise(0.0)

    high_lift = candidates.where(
        F.col("toxic") / toxic_rate
        >= config.min_lift * F.col("clean") / (1 - toxic_rate)
    )
    scored = high_lift.select(
        "term",
        (
            llr_component("toxic", toxic_rate) + llr_component("clean", 1 - toxic_rate)
        ).alias("surprise"),
    )
    top_terms = scored.orderBy(F.desc("surprise"), "term").take(config.max_terms)
    # By the Chernoff bound, a log-likelihood ratio ("surprise") of s has a p-value of at most exp(-s).
    scaled_p_values = np.exp([-row.surprise for row in top_terms]) * candidates.count()
    significant_indices = np.flatnonzero(
        scaled_p_values <= config.false_terms * np.arange(1, len(top_terms) + 1)
    )
    return [row.term for row in top_terms[: significant_indices.max(initial=-1) + 1]]


class _KnnClassifier:
    """A distance-weighted kNN classifier over the indexed examples, calibrated with Platt scaling."""

    # Added to every distance so that an exact match has a finite weight.
    _LEAST_DISTANCE = 0.1

    def __init__(
        self, examples: ToxicityExamples, idf: np.ndarray, neighbours: int
    ) -> None:
        self._vocabulary = pa.array(examples.vocabulary, pa.string())
        self._idf = idf
        self._neighbours = neighbours
        # Sort similar examples together so that each term spans few blocks and the block-max bounds stay tight.
        terms = examples.vectors["terms"].to_pylist()
        table = examples.vectors.take(
            np.array(sorted(range(len(terms)), key=terms.__getitem__), np.int64)
        )
        self._ids = np.asarray(table["doc_id"])
        self._labels = np.asarray(table["label"])
        vectors = self._unit_vectors(
            table["terms"].combine_chunks(), table["counts"].combine_chunks()
        )
        self._index = BlockMaxIndex(vectors, len(idf))
        self._curve = (
            self._calibrate(vectors) if len(table) else np.array([0.0, 0.0, -np.inf])
        )

    def score(
        self, max_evidence: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = self._unit_vectors(batch["terms"], batch["counts"])
            rows, cosines = self._index.search(vectors, self._neighbours)
            is_evidence = (rows >= 0) & (np.arange(self._neighbours) < max_evidence)
            evidence = pa.StructArray.from_arrays(
                [
                    self._ids[rows[is_evidence]],
                    self._labels[rows[is_evidence]],
                    cosines[is_evidence],
                ],
                ["example_id", "label", "cosine"],
            )
            scores = {
                "doc_id": batch["doc_id"],
                "score": sigmoid(
                    (self._tally(rows, cosines) * self._curve).sum(axis=1)
                ),
                "terms": build_list_array(
                    self._vocabulary.take(vectors.terms), vectors.offsets
                ),
                "evidence": build_list_array(
                    evidence, lengths_to_offsets(is_evidence.sum(axis=1))
                ),
            }
            yield pa.record_batch(scores)

    def _unit_vectors(self, terms: pa.ListArray, counts: pa.ListArray) -> SparseRows:
        offsets = lengths_to_offsets(np.asarray(terms.value_lengths()))
        term_ids = np.asarray(terms.flatten())
        weights = (1 + np.log(np.asarray(counts.flatten()))) * self._idf[term_ids]
        row_indices = offsets_to_row_indices(offsets)
        return SparseRows(
            offsets,
            term_ids,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        )

    def _tally(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Build the calibration features: log-scaled toxic and clean vote totals, plus an intercept column."""
        votes = (rows >= 0) / (1 - cosines + self._LEAST_DISTANCE)
        is_toxic = np.append(self._labels, 0)[rows] == 1
        log_votes = [
            np.log1p((votes * mask).sum(axis=1)) for mask in (is_toxic, ~is_toxic)
        ]
        return np.column_stack([*log_votes, np.ones(len(rows))])

    def _calibrate(self, vectors: SparseRows) -> np.ndarray:
        """Fit two coefficients and an intercept by Platt scaling on leave-one-out votes."""
        rows, cosines = self._index.search(vectors, self._neighbours + 1)
        non_self = np.argsort(
            rows == np.arange(len(rows))[:, None], axis=1, kind="stable"
        )[:, :-1]
        features = self._tally(
            np.take_along_axis(rows, non_self, 1),
            np.take_along_axis(cosines, non_self, 1),
        )
        num_toxic = self._labels.sum()
        penalties = np.array([0.1, 0.1, 0.0])
        targets = np.where(
            self._labels == 1,
            (num_toxic + 1) / (num_toxic + 2),
            1 / (len(rows) - num_toxic + 2),
        )

        def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ coefficients
            loss = (
                np.logaddexp(0, log_odds).sum()
                - targets @ log_odds
                + penalties @ coefficients**2 / 2
            )
            return (
                loss,
                features.T @ (sigmoid(log_odds) - targets) + penalties * coefficients,
            )

        return minimize(loss_and_gradient, np.zeros(3))
