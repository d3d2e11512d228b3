import base64
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.best_fit import best_fit_decreasing
from patronage.llm.packing import read_packed_shards, write_packed_shards
from patronage.llm.tokenizing import (
    DEFAULT_TOKENIZER_FILE,
    SPLIT_PATTERN,
    load_tokenizer,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, create_corpus_df


def vocabulary(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def plain():
    lines = map(
        bytes.split, vocabulary(DEFAULT_TOKENIZER_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def by_word():
    return load_tokenizer().new_encoder()


def encode_texts(encoder, texts):
    token_ids, offsets = encoder(pa.array(texts, pa.string()))
    return [row.tolist() for row in np.split(token_ids, offsets[1:-1])]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text("  \n\t\xa0\u2003\x85'sta1.é語😀\x1c", max_size=20),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain, by_word, texts):
    assert encode_texts(by_word, texts) == [
        plain.encode_ordinary(text or "") for text in texts
    ]


def test_loads_json_and_sentencepiece_tokenizers(plain):
    texts = [generate_text(1, 30), None, "not <|endoftext|> special"]
    json_tokenizer = load_tokenizer(vocabulary("byte_bpe_50k.json"))
    assert json_tokenizer.end_id == 50256
    assert encode_texts(json_tokenizer.new_encoder(), texts) == [
        plain.encode_ordinary(text or "") for text in texts
    ]
    model_path = vocabulary("piece_bpe_32k.model")
    sp_processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    assert sp_processor.decode(
        encode_texts(load_tokenizer(model_path).new_encoder(), texts)
    ) == [text or "" for text in texts]


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if feasible_loads := [load for load in bin_loads if load + size <= capacity]:
            bin_loads[bin_loads.index(max(feasible_loads))] += size
        else:
            bin_loads.append(size)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes, int), capacity), sizes)
    ) == sorted(bin_loads)


def test_shards_contain_every_token_once_and_split_only_oversized_documents(
    spark, tmp_path, plain
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                *(generate_text(seed, seed % 30) for seed in range(200)),
            ]
        )
    ]
    rows += [rows[20], rows[20], (None, "no id")]
    manifest = write_packed_shards(
        create_corpus_df(spark, rows),
        tmp_path,
        load_tokenizer(),
        64,
        shard_bytes=30_000,
    ).collect()

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        token_ids = [*plain.encode_ordinary(text or ""), 50256]
        expected.update(
            (doc_id, start, tuple(token_ids[start : start + 64]))
            for start in range(0, len(token_ids), 64)
        )
    sequences = read_packed_shards(spark, tmp_path).collect()
    shard_arrays = {
        shard.shard: np.load(shard.path.removeprefix("file:"), mmap_mode="r")
        for shard in manifest
    }
    for row in sequences:
        token_ids, positions = (
            np.frombuffer(column, row.id_type).tolist()
            for column in (row.input_ids, row.position_ids)
        )
        assert token_ids == shard_arrays[row.shard][row.sequence].tolist()
        assert (
            token_ids[row.n_tokens :] == [50256] * (64 - row.n_tokens)
            and row.cu_seqlens[-1] == row.n_tokens
        )
        for doc_id, offset, start, stop in zip(
            row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            assert positions[start:stop] == list(range(stop - start))
            actual[doc_id, offset, tuple(token_ids[start:stop])] += 1
    assert actual == expected
    assert len(manifest) > 2 and sum(
        shard.n_tokens for shard in manifest
    ) > 0.97 * 64 * len(sequences)


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(FileExistsError):
        write_packed_shards(create_corpus_df(spark, []), tmp_path, load_tokenizer())
