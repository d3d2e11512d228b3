"""Small test corpora. All words are synthetic, including the "abusive" ones."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.runtime import create_local_dataframe

_SYLLABLES = "ba ko mi ru sel tan vo zé ña lü pri gor".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "shard",
    "score",
    "node",
    "bucket",
    "fingerprint",
    "label",
    "spans",
    "copies",
    "document",
    "range",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "Ünï\xa0code \u2003 😀 İ \x00 \x1c",
    "a " * 30_000,
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names conflict with internal columns."""
    return (
        create_local_dataframe(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))
        .repartition(3)
    )


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(members) for node, members in components.items()}
