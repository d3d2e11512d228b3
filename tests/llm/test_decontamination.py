import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import decontamination
from patronage.llm.myers import find_best_match, min_edit_distances
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, create_corpus_df
from tests.support import assert_rows_equal, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_best_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé😀", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)
    prefix = pattern[:64]
    match_masks = [
        [
            sum(
                1 << i
                for i, pattern_char in enumerate(prefix)
                if pattern_char == text_char
            )
        ]
        for text_char in text
    ]
    assert (
        min_edit_distances(np.array(match_masks, np.uint64), np.array([len(prefix)]))
        == reference_best_match(prefix, text)[0]
    )


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(("", "a", "á")) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("rate", [0.0, 0.02, 0.1, 0.3])
def test_prefilters_keep_all_matches_near_edit_distance_threshold(rate):
    rng = random.Random(rate)
    patterns = [
        "".join(rng.choices("abá", k=length))
        for length in (1, 7, 10, 19, 30, 45, 70, 140)
    ]
    texts = [
        "b" * rng.randrange(3)
        + apply_random_edits(rng, pattern, int(len(pattern) * rate * 1.5) + extra_edits)
        + "a" * rng.randrange(3)
        for pattern in patterns
        for extra_edits in (0, 0, 1, 1, 2, 3)
    ]
    candidates = [
        (row, pattern, *reference_best_match(pattern, text))
        for row, text in enumerate(texts)
        for pattern in patterns
    ]
    expected = [match for match in candidates if match[2] <= int(len(match[1]) * rate)]
    assert sorted(
        decontamination._FuzzyMatcher(patterns, rate).matches(texts)
    ) == sorted(expected)


def test_detects_contaminated_documents_and_keeps_clean_ones(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 40)
    benchmark_df = create_corpus_df(
        spark,
        [(1, first), (1, first), (2, second), (3, second.upper()), (4, None), (5, " ")],
        ITEM_SCHEMA,
    )
    contaminated_rows = [
        (1, f"{generate_text(3, 20_000)} {first}"),
        (2, second.replace(" ", "\n ")),
        (3, f"{first[:50]}###{first[52:]}"),
    ]
    clean_rows = [
        (4, first[: len(first) // 2]),
        (5, generate_text(4, 500)),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = create_corpus_df(
        spark, [*contaminated_rows, contaminated_rows[2], *clean_rows]
    )

    matches_df = decontamination.find_benchmark_matches(
        docs_df, benchmark_df, block_bytes=500
    ).select("doc_id", "item_id", "distance")
    assert_rows_equal(
        matches_df, [(1, 1, 0), (2, 2, 0), (2, 3, 0), (3, 1, 3), (3, 1, 3)]
    )
    flagged = [
        (1, True, [1], 0),
        (2, True, [2, 3], 0),
        (3, True, [1], 3),
        (3, True, [1], 3),
    ]
    assert_rows_equal(
        decontamination.build_contamination_report(docs_df, benchmark_df),
        flagged + [(i, False, [], None) for i, _ in clean_rows],
    )
    null_id_df = create_corpus_df(spark, [(None, first)])
    assert_rows_equal(
        decontamination.decontaminate(docs_df.union(null_id_df), benchmark_df),
        collect_rows(create_corpus_df(spark, clean_rows)),
    )
