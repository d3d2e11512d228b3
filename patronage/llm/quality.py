"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A line's score depends on its own features and on the features and likely labels of the adjacent lines.
Labels exist only at the document level, so in training each line inherits its document's label.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import split_batches_by_text_size, build_list_array
from patronage.llm.chain_crf import ChainCrf, fit_crf
from patronage.llm.corpus import sample_labelled_documents, select_texts
from patronage.llm.line_features import extract_line_features
from patronage.llm.ragged import lengths_to_offsets, offsets_to_row_indices
from patronage.runtime import materialize_table


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean and standard deviation used to standardise its line features."""

    mean: np.ndarray
    spread: np.ndarray
    field: ChainCrf


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 150_000,
) -> QualityModel:
    """Train the CRF on ``docs`` and a ``labels`` table of ``doc_id`` and ``label`` (1 for good, 0 for bad).

    Training uses whole labelled documents, sampled by hash, up to ``max_documents`` and ``max_lines`` in total.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            features, _, offsets = extract_line_features(batch["text"])
            flat_features = build_list_array(
                features.ravel(), offsets * features.shape[1]
            )
            yield pa.record_batch(
                [batch["draw"], batch["label"], np.diff(offsets), flat_features],
                column_names,
            )

    column_names = ["draw", "label", "lines", "measures"]
    sample = sample_labelled_documents(docs, labels, max_documents).withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    featurized = sample.mapInArrow(
        featurize, "draw long, label int, lines long, measures array<float>"
    )
    featurized = materialize_table(
        featurized.where(F.col("lines") <= max_lines).dropDuplicates(["draw"])
    )
    line_counts = (
        featurized.select("draw", "lines")
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    n_docs = int(np.searchsorted(np.cumsum(line_counts["lines"]), max_lines, "right"))
    within_budget = (
        F.col("draw") <= line_counts["draw"][n_docs - 1].as_py()
        if n_docs
        else F.lit(False)
    )
    training_set = featurized.where(within_budget).toArrow().sort_by("draw")

    n_features = extract_line_features(pa.array([""])).measures.shape[1]
    features = np.asarray(
        pc.list_flatten(training_set["measures"]), np.float64
    ).reshape(-1, n_features)
    mean, std = (
        (features.mean(axis=0), features.std(axis=0))
        if n_docs
        else (np.zeros(n_features), np.ones(n_features))
    )
    # Floor the standard deviation so that features that are near-constant in training don't blow up at inference.
    std = np.maximum(std, 0.02)
    offsets = lengths_to_offsets(np.asarray(training_set["lines"]))
    line_labels = np.asarray(training_set["label"])[offsets_to_row_indices(offsets)]
    return QualityModel(
        mean,
        std,
        fit_crf(
            _add_context_features((features - mean) / std, offsets),
            offsets,
            line_labels,
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score document quality, returning ``doc_id``, ``score`` and ``line_scores`` for every input row.

    ``line_scores`` are the marginal probabilities that each non-blank line is good, and ``score`` is their mean
    weighted by line length in bytes. A null or blank text is scored as one empty line. Identical texts get identical
    scores, and a model trained without labels always returns 0.5.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            features, lengths, offsets = extract_line_features(batch["text"])
            line_scores = model.field.marginals(
                _add_context_features((features - model.mean) / model.spread, offsets),
                offsets,
            )
            doc_idx = offsets_to_row_indices(offsets)
            weights = np.maximum(lengths, 1)
            scores = np.bincount(doc_idx, line_scores * weights) / np.bincount(
                doc_idx, weights
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "line_scores": build_list_array(line_scores, offsets),
                }
            )

    return select_texts(docs).mapInArrow(
        score_batches, "doc_id long, score double, line_scores array<double>"
    )


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the adjacent lines' features and a bias term. At document boundaries, the line's own are reused."""
    line_idx = np.arange(len(features))
    doc_idx = offsets_to_row_indices(offsets)
    prev_idx = np.maximum(line_idx - 1, offsets[doc_idx])
    next_idx = np.minimum(line_idx + 1, offsets[doc_idx + 1] - 1)
    return np.hstack(
        [features, features[prev_idx], features[next_idx], np.ones((len(features), 1))]
    )
