from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm import mixing
from patronage.runtime import create_local_dataframe
from tests.llm.corpora import create_corpus_df, words_of
from tests.support import assert_rows_equal, get_query_plan, collect_rows

SCHEMA = "doc_id long, text string, source string"


def test_weights_cycle_in_code_point_order_with_nulls_last(scattered):
    docs_df = create_corpus_df(
        scattered,
        [(0, "", source) for source in ("b", None, "😀", "B", "ｚ", "", "b", "é")],
        SCHEMA,
    )
    expected = zip(
        ("", "B", "b", "é", "ｚ", "😀", None), (1.0, 2.0, 3.0) * 3, strict=False
    )
    assert_rows_equal(mixing.cyclic_weights(docs_df, (1, 2, 3)), expected)


def test_mix_meets_capped_targets_without_python_udfs_regardless_of_partitioning(
    spark, monkeypatch
):
    rows = [(i, "w " * (1 + i % 19), "hot") for i in range(950)] + [
        (1000 + i, "w " * 10, None) for i in range(100)
    ]
    rows += [(2000 + i, "w " * 5, "tiny") for i in range(8)] + [
        (2000, "w " * 5, "tiny"),
        (None, "w " * 5, "tiny"),
    ]
    rows += [
        (3000, None, "hot"),
        (3001, " \n", "blank"),
        (3002, "w " * 450, "unweighted"),
    ]
    weights = [
        ("hot", 1.0),
        (None, 0.4),
        ("tiny", 3.0),
        ("blank", 2.0),
        ("absent", 5.0),
    ]
    docs_df = create_corpus_df(spark, rows, SCHEMA)
    weights = create_local_dataframe(spark, weights, "source string, weight double")
    query_plans = []
    original_materialize = mixing.materialize_table
    monkeypatch.setattr(
        mixing,
        "materialize_table",
        lambda df: query_plans.append(get_query_plan(df)) or original_materialize(df),
    )
    mix_plan_df = mixing.plan_mix(docs_df, weights, fan_in=32)
    assert not [
        marker
        for marker in ("Python", "Pandas", "Arrow")
        if marker in "".join([*query_plans, get_query_plan(mix_plan_df)])
    ]

    # "tiny" is capped at 150 of the 11,000 words. Redistributing its excess pushes the null source to its cap too.
    targets = {"tiny": 150, None: 3000, "hot": 7850, "blank": 0, "unweighted": 0}
    plan_rows = collect_rows(mix_plan_df)
    sampled_words = Counter()
    for _, source, size, _, target, copies in plan_rows:
        assert target == pytest.approx(targets[source]) and 0 <= copies <= 3
        sampled_words[source] += size * copies
    assert all(
        abs(sampled_words[source] - target) <= 19 / 2
        for source, target in targets.items()
    )
    assert Counter(row[:3] for row in plan_rows) == Counter(
        (i, source, len(words_of(text))) for i, text, source in rows
    )
    assert_rows_equal(
        mixing.plan_mix(docs_df.repartition(2, "text"), weights, fan_in=32), plan_rows
    )

    mixed_df, copies = mixing.apply_mix(docs_df, mix_plan_df), {
        row[0]: row[-1] for row in plan_rows
    }
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source"),
        [row for row in rows for _ in range(copies[row[0]])],
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    # 400 sources with the same 60 documents give 400 independent samples.
    docs_df = spark.range(24_000).selectExpr(
        "id doc_id", "repeat('w ', 1 + id % 6) text", "string(id div 60) source"
    )
    weights_df = docs_df.select("source", F.lit(1.0).alias("weight"))
    mix_plan_df = mixing.plan_mix(docs_df, weights_df, share=1.3, fan_in=8)
    assert [
        mean for _, mean in mix_plan_df.groupBy("size").avg("copies").collect()
    ] == pytest.approx([1.3] * 6, abs=0.025)
