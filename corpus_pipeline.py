"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last return documents with the same
columns. :func:`run_resumable` persists each stage's table, so that a run can be stopped, inspected
and resumed.

Every stage treats each row as a document, even if its id is null or duplicated. Input texts are
processed in full, regardless of length. Extra columns may have any name and contain nulls; they
pass through until packing. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from auditloom.cli import main
from auditloom.llm import exact_repeats, jobs, mixing, near_duplicates, quality
from auditloom.llm.frames import Workspace, keep
from auditloom.llm.stages import StageTables
from auditloom.sources.tables import get_table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts count as too short. Duplicate rows and texts exactly at a threshold are kept.
    """
    return quality.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates, ordering null ids last.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of any 400-byte or 50-word span, and drop documents left empty.

    This also drops null texts and duplicate rows of at least 400 bytes. Lower ids count as earlier.
    """
    deduplicated = exact_repeats.remove_repeats(
        docs, min_words=exact_repeats.MIN_REPEAT_WORDS
    )
    return _update_char_counts(deduplicated).filter(col("text") != "")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, with one row each time a document is sampled.

    Null counts as its own source, and ties break by source sort order. Texts with no words are dropped.
    """
    return _update_char_counts(mixing.Mixture(docs, jobs.TRAINING_MIX).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence.

    A null or empty text counts as one end token, and duplicate rows are packed separately.
    """
    return jobs.packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    *cleaning_stages, (_, pack) = STAGES
    docs = jobs.read_table(spark, sf_dir)
    materialized = None
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = materialized = workspace.table(
                stage(spark, docs, sf_dir), superseding=materialized
            )
        return keep(pack(spark, docs, sf_dir))


def run_resumable(spark: SparkSession, data_dir: str, *, stage_dir: str) -> DataFrame:
    """Run the stages not yet completed in ``stage_dir`` and persist their tables."""
    tables = StageTables(spark, stage_dir, get_table_path(data_dir, "documents"))
    docs = jobs.read_table(spark, data_dir)
    for name, stage in STAGES:
        docs = tables.table(name, partial(stage, spark, docs, data_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main(jobs={"run": run_resumable})
