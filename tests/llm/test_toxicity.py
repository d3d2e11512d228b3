import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from patronage.llm import jobs
from patronage.llm.block_max import BlockMaxIndex, SparseRows
from patronage.llm.ragged import lengths_to_offsets
from patronage.llm.toxicity import build_toxicity_examples, score_toxicity
from patronage.runtime import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, create_corpus_df

# Synthetic terms for testing.
INSULTS = ("grumpf", "snörk", "blarg", "zonk", "wibble")


def to_sparse_rows(dense):
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )


@pytest.mark.parametrize(("rows", "k"), [(0, 3), (5, 9), (300, 1), (300, 7)])
def test_block_max_search_matches_brute_force(rows, k):
    rng = np.random.default_rng(rows + k)
    # Integer weights produce many exact ties.
    vectors, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) * 1.0
        for n in (rows, 80)
    )
    indices, dot_products = BlockMaxIndex(
        to_sparse_rows(vectors), 30, block_rows=8
    ).search(to_sparse_rows(queries), k)
    for scores, top_indices, top_scores in zip(
        queries @ vectors.T, indices, dot_products, strict=True
    ):
        expected = sorted(
            np.flatnonzero(scores), key=lambda row, scores=scores: (-scores[row], row)
        )[:k]
        assert top_indices.tolist() == expected + [-1] * (k - len(expected))
        assert top_scores.tolist() == scores[expected].tolist() + [0] * (
            k - len(expected)
        )


def test_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.arange(1.0, 641)[:, None]), 1)
    scored_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[2]) or score_blocks(*args),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), 3)[0].tolist() == [
        [639, 638, 637]
    ] and scored_blocks == [9]


def test_scores_unseen_documents_by_exact_cosine_similarity_on_discriminative_terms(
    spark,
):
    rng = random.Random(0)
    insults = {i: ",".join(rng.choices(INSULTS, k=3)).upper() for i in range(0, 400, 5)}
    texts = {
        i: f"{generate_text(i, 40)} «{insults.get(i, '')}»"
        + " you" * (i in insults or i % 2)
        for i in range(400)
    }
    texts |= (
        {1000 + i: f"{texts[0]} {i}" for i in range(40)}
        | dict(enumerate(EDGE_CASE_TEXTS, 2000))
        | {None: texts[305]}
    )
    labels = [(i, int(i in insults)) for i in range(300)] + [
        (1000 + i, 1) for i in range(40)
    ]
    labels += [(2000, 0), (0, 1), (301, None), (None, 1), (9999, 1)]
    docs = create_corpus_df(spark, texts.items())
    examples = build_toxicity_examples(
        docs.union(docs.limit(9)),
        create_local_dataframe(spark, labels, "doc_id long, label int"),
    )
    # Feature selection excludes filler words from a heavily duplicated text and a word found in half the clean texts.
    assert sorted(examples.vocabulary) == sorted(INSULTS)

    term_counts = {
        i: Counter(re.findall(r"\w+", (text or "").lower()))
        for i, text in texts.items()
    }
    idf = [
        1
        + math.log(
            (1 + len(texts))
            / (1 + sum(term in counts for counts in term_counts.values()))
        )
        for term in INSULTS
    ]

    def compute_unit_tfidf(i):
        weights = (
            np.array(
                [
                    1 + math.log(term_counts[i][term]) if term in term_counts[i] else 0
                    for term in INSULTS
                ]
            )
            * idf
        )
        return weights / (np.linalg.norm(weights) or 1)

    example_vectors = np.array(
        [compute_unit_tfidf(i) for i in examples.vectors["doc_id"].to_pylist()]
    )
    scored = {row.doc_id: row for row in score_toxicity(docs, examples).collect()}
    assert scored.keys() == texts.keys() and scored[None].score == scored[305].score
    for i in [*range(300, 400), *range(2000, 2000 + len(EDGE_CASE_TEXTS))]:
        assert scored[i].score > 0.9 if i in insults else scored[i].score < 0.05
        top_cosines = [
            cosine
            for cosine in sorted(example_vectors @ compute_unit_tfidf(i), reverse=True)[
                :3
            ]
            if cosine
        ]
        assert [neighbour.cosine for neighbour in scored[i].evidence] == pytest.approx(
            top_cosines
        )
        assert [
            compute_unit_tfidf(i) @ compute_unit_tfidf(neighbour.example_id)
            for neighbour in scored[i].evidence
        ] == pytest.approx(top_cosines)


def test_scores_are_zero_without_labels(spark):
    docs = create_corpus_df(spark, [(1, "grumpf"), (2, None)])
    examples = build_toxicity_examples(
        docs, create_local_dataframe(spark, [], "doc_id long, label int")
    )
    assert [row.score for row in score_toxicity(docs, examples).collect()] == [0, 0]


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    scores = (
        jobs.toxicity_scores(spark, large_dir)
        .where("held_out")
        .select("doc_id", "score", "predicted")
    )
    holdout = (
        scores.toArrow()
        .to_pandas()
        .merge(pq.read_table(f"{large_dir}/labels.parquet").to_pandas())
    )
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.9
        and holdout.predicted[holdout.toxic == 0].mean() < 0.02
    )
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.02)
