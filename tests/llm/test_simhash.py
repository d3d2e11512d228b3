import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from patronage.llm import simhash
from patronage.llm.bit_slices import find_hamming_pairs
from patronage.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    smallest_reachable,
    create_corpus_df,
    words_of,
)
from tests.support import assert_rows_equal, collect_rows

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reference_simhash(text):
    words = words_of((text or "").translate(_LOWER))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return [
        (node, to_signed_int64(fingerprints[node]), root)
        for node, root in smallest_reachable(fingerprints, edges).items()
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_search_matches_brute_force_hamming_distance(radius):
    rng = random.Random(radius)
    values = [
        flip_random_bits(rng, 0xF00D << 48, rng.randrange(radius + 3))
        for _ in range(200)
    ]
    starts, stops = np.sort(
        [[rng.randrange(201) for _ in values] for _ in range(2)], axis=0
    )
    fingerprints = np.array(values, np.uint64)
    actual = [
        pair
        for batch in find_hamming_pairs(
            fingerprints, fingerprints, starts, stops, radius
        )
        for pair in zip(*batch, strict=True)
    ]
    candidates = [(i, j) for i in range(200) for j in range(starts[i], stops[i])]
    assert actual == [
        (i, j) for i, j in candidates if (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "tables"), [(10**3, 5), (10**9, 15), (10**11, 35)])
def test_key_masks_scale_with_corpus_size_and_tolerate_four_bit_flips(count, tables):
    rng = random.Random(1)
    masks = simhash.build_key_masks(count, 4)
    assert len(masks) == tables
    assert all(
        any(not mask & flipped_bits for mask in masks)
        for flipped_bits in (flip_random_bits(rng, 0, 4) for _ in range(3000))
    )


def test_clusters_match_reference_for_skewed_buckets_and_chains(spark):
    rng = random.Random(2)
    values = [
        flip_random_bits(rng, 2**63 + 12345, rng.randrange(7)) for _ in range(300)
    ] + [rng.getrandbits(64)]
    for _ in range(100):
        values.append(flip_random_bits(rng, values[-1], rng.choice((4, 4, 4, 5))))
    fingerprints = dict(zip(rng.sample(range(1000), len(values)), values, strict=True))
    fingerprints_df = create_local_dataframe(
        spark,
        [(i, to_signed_int64(value)) for i, value in fingerprints.items()],
        "doc_id long, fingerprint long",
    )
    assert_rows_equal(
        simhash.link_fingerprints(fingerprints_df, tile_rows=40),
        reference_clusters(fingerprints, 4),
    )


def test_document_fingerprints_and_clusters_match_reference(spark):
    long_text = generate_text(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text + " more",
        long_text.replace(" ", "\n"),
        generate_text(2, 50),
        generate_text(3, 4),
    ]
    expected = reference_clusters(
        {i: reference_simhash(text) for i, text in enumerate(texts)}, 4
    )
    assert [root for _, _, root in expected][8:11] == [8, 8, 8]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    null_id_row = (None, to_signed_int64(reference_simhash("no id")), None)
    assert_rows_equal(
        simhash.cluster_near_duplicates(create_corpus_df(spark, rows)),
        [*expected, expected[3], null_id_row],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (5, "a b"),
            (5, "a b"),
            (7, "A  B"),
            (8, generate_text(1, 40)),
            (None, "a b"),
            (9, None),
            (10, ""),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[0] or -1 for row in collect_rows(deduplicated_df)) == [
        -1,
        5,
        8,
        9,
    ]
