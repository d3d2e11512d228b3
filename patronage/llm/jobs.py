"""Jobs that run the corpus operators with production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs import job
from patronage.llm import (
    decontamination,
    embeddings,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from patronage.llm.tokenizing import load_tokenizer
from patronage.llm.warc_captures import assemble_captures, with_originals
from patronage.llm.warc_files import read_records
from patronage.sources.output import Output
from patronage.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _with_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scores.columns[2:]
    )


def train_and_score_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` for toxicity using the labelled documents in ``data_dir``, holding out a fifth for testing."""
    spark = docs.sparkSession
    held_out = _in_fold(0, 5)
    labels = _read_training_labels(spark, data_dir, "toxic", held_out)
    examples = toxicity.build_toxicity_examples(
        read_table(spark, data_dir, "documents"), labels
    )
    return _with_predictions(toxicity.score_toxicity(docs, examples), held_out)


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Compute each document's copy count for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write ``docs`` to ``token_shards`` as shards of packed token ids and return the stored sequences."""
    folder = Output(docs.sparkSession, output_dir).path("token_shards")
    packing.write_packed_shards(docs, folder, load_tokenizer(tokenizer_file))
    return packing.read_packed_shards(docs.sparkSession, folder)


@job
def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize the documents, pack them into 2,048-token sequences and write those as NumPy shards."""
    return pack_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )


@job
def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of four-word shingles are within Hamming distance 4."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with the nearest labelled examples as evidence."""
    return train_and_score_toxicity(read_table(spark, data_dir, "documents"), data_dir)


@job
def byte_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write the documents as contiguous, byte-balanced shards and return each document's location and checksum."""
    folder = Output(spark, output_dir).path("document_shards")
    return sharding.write_shards(
        read_table(spark, data_dir, "documents"), folder, shards
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


@job
def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and return counts and a hash of the remaining text."""
    cleaned = substrings.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    kept_sha256 = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the expected fraction of its text in good lines, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = quality.train_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _with_predictions(quality.score_quality(docs, model), held_out)


@job
def archive_captures(spark: SparkSession, archives: str) -> DataFrame:
    """Read the WARC files matching a glob as one nested row per capture, resolving revisits to their originals."""
    return with_originals(assemble_captures(read_records(spark, archives)))


@job
def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95, marking each cluster's lowest id as kept."""
    return embeddings.cluster_similar_vectors(read_table(spark, data_dir, "embeddings"))


@job
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document so that every source supplies its target share of words."""
    plan = plan_source_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


@job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, allowing one edit per ten characters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)
