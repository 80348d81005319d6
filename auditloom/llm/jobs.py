"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from auditloom.llm import (
    exact_repeats,
    fuzzy_repeats,
    licenses,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    quality,
    revisits,
    tokens,
    toxicity,
    warc,
)
from auditloom.llm.text import total_span_length
from auditloom.sources.tables import get_table_path

TRAINING_MIX = mixing.Recipe(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of earlier text."""
    return fuzzy_repeats.remove_passages(read_table(spark, data_dir)).select(
        "doc_id",
        total_span_length(col("spans")).alias("n_removed_words"),
        size("spans").cast("long").alias("n_spans"),
        "passages",
        "text",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component within its label, at cosine >= 0.93."""
    components = near_vectors.group_near_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of them from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_classifier(docs, labels.filter(~is_held_out))
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    clusters = near_duplicates.group_near_duplicates(read_table(spark, data_dir))
    return clusters.select("doc_id", "cluster_id", "kept")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 400-byte substring duplicated in the corpus.

    A duplicate 50-word passage may be shorter than 400 bytes, or differ in case and whitespace.
    The output also counts the words in all such passages, and how many of them copy earlier text.
    """
    docs = read_table(spark, data_dir)
    min_words = exact_repeats.MIN_REPEAT_WORDS
    return exact_repeats.mark_repeats(
        docs, keep_first=False, min_words=min_words
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        total_span_length(col("repeated_words")).alias("n_repeated_words"),
        total_span_length(col("copied_words")).alias("n_copied_words"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and filtering decision."""
    ledger = quality.build_ledger(read_table(spark, data_dir).select("doc_id", "text"))
    base_failed = ~quality.BASE_POLICY.keeps(col("failure_bits"))
    evaluated = (
        quality.apply_policy(ledger).withColumn("base_failed", base_failed).drop("text")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Count the documents and words each rule removes per policy, from a stored quality ledger."""
    return quality.compute_ablations(spark.read.parquet(ledger_dir))


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of each row in the ``files`` table (``doc_id``, ``path``, ``text``)."""
    return licenses.scan_licenses(read_table(spark, data_dir, "files"))


def restored_pages(
    spark: SparkSession, archive_dir: str, *, allow_damage: bool = False
) -> DataFrame:
    """Resolve not-modified revisit records in a directory of WARC files to their original pages."""
    records = warc.read_warc(spark, archive_dir, allow_damage)
    return revisits.resolve_revisits(warc.parse_records(records))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    return mixing.Mixture(read_table(spark, data_dir), TRAINING_MIX).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within 2,048-token training sequences."""
    return packing_plan(read_table(spark, data_dir))


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = packing.SEQUENCE_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of token ids."""
    chunks = tokens.tokenize_documents(read_table(spark, data_dir), length, tokenizer)
    return packing.assemble_sequences(packing.pack_pieces(chunks, length))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum."""
    chunks = tokens.tokenize_documents(docs, packing.SEQUENCE_TOKENS)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
