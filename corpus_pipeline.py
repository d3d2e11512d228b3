"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The data directory provides the ``documents``, their
``labels`` and the ``benchmark``. All stages except the last preserve the input columns. See each operator
for how it handles nulls, blank texts and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import decontamination, jobs, mixing, simhash
from patronage.llm.corpus import select_keyed_texts, exclude_documents
from patronage.runtime import materialize_table
from patronage.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic.

    Rows that share an id are kept or dropped together. Rows with a null id are evaluated individually.
    """
    toxic_docs = jobs.train_and_score_toxicity(select_keyed_texts(docs), sf_dir).where(
        F.col("predicted") == 1
    )
    return exclude_documents(docs, materialize_table(toxic_docs.select("doc_id")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mixing.apply_mix(docs, jobs.plan_source_mix(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per training sequence."""
    return jobs.pack_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, storing each result as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
