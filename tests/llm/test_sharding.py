import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from patronage.llm import jobs, jobs_sql
from patronage.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, create_corpus_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
)


def test_shard_boundaries_follow_global_prefix_sum_across_ranges(spark, tmp_path):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -50),
        *[(3 * i, generate_text(i, i % 90)) for i in range(400)],
    ]
    rows += [(2**62, "twice"), (2**62, "twice"), (2**62 + 1, "x")]
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    expected = []
    rows_per_shard = Counter()
    offset = 0
    for row, size in zip(rows, sizes, strict=True):
        shard = (2 * offset + size) * 7 // (2 * sum(sizes))
        expected.append((*row, "theirs", size, shard, rows_per_shard[shard]))
        rows_per_shard[shard], offset = rows_per_shard[shard] + 1, offset + size

    written_df = write_shards(
        create_corpus_df(spark, rows),
        str(tmp_path / "out"),
        shards=7,
        range_bytes=15_000,
    )
    assert_rows_equal(
        written_df.select("doc_id", "text", "range", "size", "shard", "slot"), expected
    )
    for shard, count in rows_per_shard.items():
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ] == [*range(count)]
    assert len(list(tmp_path.rglob("*.parquet"))) > len(rows_per_shard)


def test_duplicate_and_null_ids_spread_across_partitions_without_changing_assignments(
    spark,
):
    docs_df = create_corpus_df(
        spark,
        [((None, 7, 2**62 + i)[i % 3], generate_text(i, 20)) for i in range(1800)],
    )
    multi_range_df, single_range_df = (
        assign_shards(docs_df, shards=5, range_bytes=size) for size in (12_000, 1 << 30)
    )
    assert_rows_equal(multi_range_df, collect_rows(single_range_df))
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                multi_range_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 200
    )
    # The range bounds are parsed once, during query planning.
    assert "from_json" not in get_query_plan(multi_range_df)


def test_byte_shards_matches_sql_and_reports_text_checksums(spark, tiny_dir):
    result_df = jobs.byte_shards(spark, tiny_dir)
    assert_matches_sql(
        result_df.select("doc_id", "size", "shard", "slot"),
        tiny_dir,
        jobs_sql.SHARD_ASSIGNMENTS_SQL,
    )
    texts = collect_rows(
        pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None) for doc_id, text in texts
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text_crc32", "law", "grown_shard"), expected
    )


def test_byte_shards_runs_in_fresh_spark_session(small_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "patronage.llm",
        "byte_shards",
        "--data-dir",
        small_dir,
        "--output-dir",
        tmp_path,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=300)
    output_table = pq.read_table(
        tmp_path / "document_shards", columns=["doc_id", "text"]
    )
    assert sorted(collect_rows(output_table)) == sorted(
        collect_rows(pq.read_table(f"{small_dir}/documents.parquet").select([0, 1]))
    )
