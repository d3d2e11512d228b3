from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from patronage.cli import build_parser
from patronage.jobs import discover_jobs
from patronage.llm.decontamination import normalise
from patronage.runtime import map_concurrently, materialize_table
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, create_corpus_df, words_of

MODULES = ["patronage.llm.jobs"]


def test_each_stage_transforms_previous_stage_output(spark, small_dir, monkeypatch):
    stage_dfs = []
    original_materialize = corpus_pipeline.materialize_table
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize_table",
        lambda df: stage_dfs.append(original_materialize(df)) or stage_dfs[-1],
    )
    sequences = (
        corpus_pipeline.run(spark, small_dir).select("doc_ids", "doc_offsets").collect()
    )
    raw, labels, benchmark = (
        pq.read_table(f"{small_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels", "benchmark")
    )
    non_toxic, deduplicated, decontaminated, mixed = (
        df.toArrow().to_pandas() for df in stage_dfs if "text" in df.columns
    )
    for before, after in zip(
        (raw, non_toxic, deduplicated, decontaminated),
        (non_toxic, deduplicated, decontaminated, mixed),
        strict=True,
    ):
        assert list(after) == list(raw) and len(after.merge(before)) == len(after)

    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.5
    assert (
        non_toxic.text.duplicated().any() and not deduplicated.text.duplicated().any()
    )
    assert len(deduplicated) > 0.9 * non_toxic.text.nunique()
    is_contaminated = deduplicated.text.map(normalise).map(
        lambda text: any(item in text for item in benchmark.text.map(normalise))
    )
    assert is_contaminated.any() and set(decontaminated.doc_id) == set(
        deduplicated.doc_id[~is_contaminated]
    )
    word_counts = [
        stage_output.text.map(words_of).map(len).sum()
        for stage_output in (decontaminated, mixed)
    ]
    assert mixed.doc_id.duplicated().any() and word_counts[1] == pytest.approx(
        word_counts[0], rel=0.03
    )
    packed_doc_ids = (
        i
        for row in sequences
        for i, offset in zip(row.doc_ids, row.doc_offsets, strict=True)
        if offset == 0
    )
    assert Counter(packed_doc_ids) == Counter(mixed.doc_id)


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tiny_dir):
    rows = [
        (i, text, None if i % 2 else "odd") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100 + i, generate_text(i, 50), "plain") for i in range(20)] * 2 + [
        (None, generate_text(99, 50), "plain")
    ]
    docs_df = create_corpus_df(
        spark, rows, "doc_id long, text string, source string"
    ).selectExpr("*", "1 kept", "2 `gone.doc_id`")
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize_table(stage(spark, docs_df, tiny_dir))
    assert {None, *range(100, 120)} <= {
        doc_id for row in docs_df.select("doc_ids").collect() for doc_id in row.doc_ids
    }


def test_empty_tables_give_empty_results(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    jobs = discover_jobs(MODULES) | {"pipeline": corpus_pipeline.run}
    input_paths = dict.fromkeys(jobs, str(tmp_path)) | {
        "archive_captures": f"{tmp_path}/*.warc"
    }
    assert (
        map_concurrently(
            spark, lambda name: jobs[name](spark, input_paths[name]).collect(), jobs
        )
        == [[]] * 11
    )


def test_cli_parses_corpus_job_arguments():
    args = build_parser(MODULES).parse_args(
        "byte_shards --data-dir in --output-dir out --shards 4".split()
    )
    assert (args.job, args.shards) == ("byte_shards", 4)
