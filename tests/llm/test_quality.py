from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from patronage.llm import jobs
from patronage.llm.chain_crf import ChainCrf, fit_crf
from patronage.llm.quality import score_quality, train_quality_model
from patronage.runtime import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, create_corpus_df

OFFSETS = np.array([0, 1, 5, 7, 12])


def path_weight(crf, features, path):
    return np.exp(
        features @ crf.weights @ path
        + sum(crf.moves[transition] for transition in pairwise(path))
    )


def enumerate_paths(crf, features):
    paths = np.array(list(product((0, 1), repeat=len(features))))
    return paths, np.array([path_weight(crf, features, path) for path in paths])


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12, 3))
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = [
        enumerate_paths(crf, features[start:stop]) for start, stop in pairwise(OFFSETS)
    ]
    expected = np.concatenate(
        [weights @ paths / weights.sum() for paths, weights in chains]
    )
    assert crf.marginals(features, OFFSETS) == pytest.approx(expected)


def test_fit_crf_maximises_penalised_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12, 3))
    states = rng.integers(0, 2, 12)

    def penalised_log_likelihood(params):
        crf = ChainCrf(params[:3], params[3:].reshape(2, 2))
        chains = map(slice, OFFSETS, OFFSETS[1:])
        likelihoods = [
            path_weight(crf, features[chain], states[chain])
            / enumerate_paths(crf, features[chain])[1].sum()
            for chain in chains
        ]
        return np.log(likelihoods).sum() - params @ params / 2

    fitted_crf = fit_crf(features, OFFSETS, states)
    optimum = np.append(fitted_crf.weights, fitted_crf.moves)
    assert all(
        penalised_log_likelihood(optimum + step) < penalised_log_likelihood(optimum)
        for step in np.vstack([np.eye(7), -np.eye(7)]) * 0.03
    )


def generate_low_quality_text(seed):
    # Synthetic text, deliberately garbled for the test.
    return " ".join(f"{word.upper()}$$$" for word in generate_text(seed, 12).split())


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    def generate_document(i):
        return "\n".join(
            (
                generate_text(9 * i + line, 18)
                if i % 3
                else generate_low_quality_text(9 * i + line)
            )
            for line in range(1 + i % 4)
        )

    mixed_lines = [
        generate_text(1, 90),
        generate_text(2, 45),
        generate_text(3, 27),
        generate_low_quality_text(1),
        generate_low_quality_text(2),
        generate_low_quality_text(3),
        generate_low_quality_text(4),
    ]
    rows = [(i, generate_document(i)) for i in range(200)] + [
        (500, "\n\n".join(mixed_lines)),
        (None, generate_document(151)),
        (3, generate_document(3)),
    ]
    docs_df = create_corpus_df(
        spark, [*rows, *enumerate([*EDGE_CASE_TEXTS, "x\n" * 5000], 600)]
    )
    labels = [(i, int(i % 3 > 0)) for i in range(150)] + [
        (600, None),
        (None, 1),
        (607, 0),
    ]
    model = train_quality_model(
        docs_df,
        create_local_dataframe(spark, labels, "doc_id long, label int"),
        max_lines=300,
    )
    scored_by_id = {row.doc_id: row for row in score_quality(docs_df, model).collect()}

    assert (
        all(0 <= row.score <= 1 for row in scored_by_id.values())
        and len(scored_by_id) == 210
    )
    assert all((scored_by_id[i].score >= 0.5) == (i % 3 > 0) for i in range(150, 200))
    line_scores = scored_by_id[500].line_scores
    assert min(line_scores[:2]) > 0.5 > max(line_scores[-3:])
    assert scored_by_id[500].score == pytest.approx(
        np.average(line_scores, weights=[len(line.encode()) for line in mixed_lines])
    )
    assert scored_by_id[None].score == pytest.approx(scored_by_id[151].score)
    assert scored_by_id[600].score == pytest.approx(scored_by_id[602].score)


def test_held_out_accuracy(spark, small_dir):
    predictions_df = (
        jobs.quality_scores(spark, small_dir)
        .where("held_out")
        .select("doc_id", "predicted")
    )
    held_out = (
        predictions_df.toArrow()
        .to_pandas()
        .merge(pq.read_table(f"{small_dir}/labels.parquet").to_pandas())
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
