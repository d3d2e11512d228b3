import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage.llm import jobs, jobs_sql, substrings
from patronage.llm.batches import byte_lengths
from patronage.llm.ragged import lengths_to_offsets
from patronage.llm.substrings import WindowConfig
from patronage.llm.varints import pack_triples, unpack_triples
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, create_corpus_df, words_of
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


def occurrences(rows, size):
    positions_by_window = defaultdict(list)
    for doc_id, text in rows:
        words = words_of(text) if doc_id is not None else []
        for start in range(len(words) - size + 1):
            positions_by_window[" ".join(words[start : start + size])].append(
                (doc_id, start)
            )
    return positions_by_window


def find_covered_words(rows, size):
    covered = set()
    for positions in occurrences(rows, size).values():
        first_doc = min(positions)[0]
        covered.update(
            (doc, start + offset)
            for doc, start in positions
            if doc > first_doc
            for offset in range(size)
        )
    return covered


def make_corpus():
    rng = random.Random(0)
    passage = generate_text(1000, 60)
    texts = [
        (
            f"{generate_text(i, 25)}\n{passage} {generate_text(500 + i, i % 20)}"
            if i % 3
            else generate_text(i, 80)
        )
        for i in range(90)
    ]
    texts += [" ".join(rng.choices("xy", k=150)) for _ in range(10)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 13,
        "a " * 12,
        passage.upper(),
        f"{generate_text(2000, 30)} {generate_text(2000, 30)}",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*rows, rows[1], (None, passage)]


@pytest.mark.parametrize(
    "windows",
    [WindowConfig(bucket_bytes=3000), WindowConfig(words=4, minimiser_words=4)],
)
def test_duplicate_span_removal_matches_brute_force(spark, windows):
    rows = make_corpus()
    covered = find_covered_words(rows, windows.words)
    originals = dict(rows)
    result = collect_rows(
        substrings.remove_duplicate_spans(create_corpus_df(spark, rows), windows)
    )
    assert len(result) == len(rows)
    for doc_id, text, n_words, n_removed in result:
        words = words_of(originals[doc_id])
        expected = [
            word
            for position, word in enumerate(words)
            if (doc_id, position) not in covered
        ]
        assert (words_of(text), n_words, n_removed) == (
            expected,
            len(words),
            len(words) - len(expected),
        )
        assert n_removed or text == originals[doc_id]


def test_duplicate_window_counts_are_exact(spark):
    positions_by_window = occurrences(make_corpus(), 13)
    counts = substrings.count_duplicate_windows(
        create_corpus_df(spark, make_corpus()), WindowConfig(bucket_bytes=3000)
    )
    assert_rows_equal(
        counts,
        [
            (window, len(positions), min(positions)[0])
            for window, positions in positions_by_window.items()
            if len(positions) > 1
        ],
    )


def send(rows, skew_mask):
    batch = pa.record_batch(list(zip(*rows, strict=True)), ["doc_id", "text"])
    return pa.Table.from_batches(
        substrings._Router(
            WindowConfig(), len(skew_mask), np.flatnonzero(skew_mask)
        ).send([batch])
    )


def test_hash_collisions_do_not_affect_spans(monkeypatch):
    rows = [
        row for row in make_corpus() if row[0] is not None and len(row[1] or "") < 1000
    ]
    monkeypatch.setattr(
        substrings,
        "gram_hashes",
        lambda values, size: np.zeros(len(values) - size + 1, np.uint64),
    )
    spans = collect_rows(substrings._Bucket(send(rows, np.zeros(1, bool)), 13).spans())
    assert {
        (doc, position) for doc, start, stop in spans for position in range(start, stop)
    } == find_covered_words(rows, 13)


def test_skew_from_common_phrase_is_spread_across_buckets():
    rows = [
        (
            i,
            f"{generate_text(i, 10)} {generate_text(7777, 9)} {generate_text(9000 + i, 10)}",
        )
        for i in range(2000)
    ]

    def count_windows_per_bucket(skew_mask):
        shuffle_records = send(rows, skew_mask)
        return np.bincount(
            shuffle_records["bucket"], shuffle_records["windows"], len(skew_mask)
        )

    baseline = count_windows_per_bucket(np.zeros(50, bool))
    assert baseline.max() > 10 * baseline.mean()
    assert (
        count_windows_per_bucket(baseline > 3 * baseline.mean()).max()
        < 4 * baseline.mean()
    )


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 3), max_size=4),
        max_size=4,
    )
)
def test_packed_triples_round_trip_with_reordered_runs(runs):
    triples = np.array(sum(runs, []), np.int64).reshape(-1, 3).T
    packed = pack_triples(
        triples, lengths_to_offsets(np.array([len(run) for run in runs], np.int64))
    )
    assert [*map(tuple, unpack_triples(packed[::-1]).T.tolist())] == sum(
        reversed(runs), []
    )


def test_shuffle_records_stay_compact_with_sparse_buckets(spark):
    dictionary = substrings._train_zstd_dictionary(
        create_corpus_df(spark, [(i, generate_text(i, 300)) for i in range(200)])
    )
    batch = pa.record_batch(
        {
            "doc_id": range(100),
            "text": [generate_text(1000 + i, 300) for i in range(100)],
        }
    )
    # With this many buckets, nearly every super-k-mer is routed to its own bucket.
    shuffle_records = pa.Table.from_batches(
        substrings._Router(WindowConfig(), 25_000_000, dictionary=dictionary).send(
            [batch]
        )
    )
    assert (
        sum(byte_lengths(shuffle_records[name]).sum() for name in ("packed", "places"))
        < 2 * batch["text"].nbytes
    )


def test_substring_removal_job_matches_sql(spark, tiny_dir):
    assert_matches_sql(
        jobs.substring_removal(spark, tiny_dir),
        tiny_dir,
        jobs_sql.DEDUPLICATED_WORDS_SQL,
    )
