"""Identify toxic query plans, generate eviction scripts and find the clients that run them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnull,
    lit,
)

from auditloom.collection.events import normalize_statement
from auditloom.functions.handles import binary_handle, hex_handle
from auditloom.functions.names import case_fold_columns
from auditloom.functions.numbers import micros_to_seconds
from auditloom.functions.patterns import text_contains
from auditloom.functions.statements import text_digest
from auditloom.operators.joins import broadcast_if_small, skew_join
from auditloom.operators.ordering import GlobalOrder, sort_with_salt
from auditloom.plans import metrics
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS
from auditloom.sources.scratch import materialize

# Statements that reference the query stats view are diagnostic queries, not part of the workload.
DIAGNOSTIC_PATTERN = "dm_exec_query_stats"


def exclude_diagnostics(query_texts: DataFrame) -> DataFrame:
    """Filter out diagnostic queries. Rows with null (encrypted) query text are also dropped."""
    return query_texts.filter(~text_contains("query_text", DIAGNOSTIC_PATTERN))


def get_toxic_workload(stats: DataFrame, query_texts: DataFrame) -> DataFrame:
    """Return the toxic statements that have a matching ``sql_handle`` in ``query_texts``."""
    return skew_join(
        metrics.toxic_only(stats),
        query_texts.select("sql_handle"),
        ["sql_handle"],
        "left_semi",
    )


def search_plans(
    stats: DataFrame,
    query_texts: DataFrame,
    query_hash: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Return statements that match ``query_hash`` or contain ``search``, with their query text.

    ``query_hash`` is a hex string and ``search`` supports wildcards. The result is empty if
    neither is given.
    """
    hash_matches = text_matches = lit(False)
    if query_hash:
        hash_matches = col("query_hash") == binary_handle(lit(query_hash))
    if search:
        text_matches = text_contains("query_text", search)
    else:
        # Most queries have few plans, so a broadcast usually avoids shuffling the query texts.
        stats = broadcast_if_small(stats.filter(hash_matches))
    # For a text-only search, the optimizer pushes the predicate below the join.
    return skew_join(stats, query_texts, ["sql_handle"]).filter(
        hash_matches | text_matches
    )


def rank_plans(statements: DataFrame, toxic_only: bool = False) -> DataFrame:
    """Classify and score :func:`search_plans` results, sorted by descending toxicity score."""
    classified = (
        metrics.toxic_only(statements) if toxic_only else metrics.classify(statements)
    )
    scored = classified.withColumn("toxicity_score", metrics.toxicity_score())
    # Hex-encode the handles after sorting, as the hex strings would dominate the shuffle size.
    ranked = sort_with_salt(
        scored, desc_nulls_last("toxicity_score"), "plan_handle", "query_hash"
    )
    return ranked.select(
        hex_handle("plan_handle").alias("plan_handle"),
        hex_handle("query_hash").alias("query_hash"),
        "execution_count",
        micros_to_seconds("max_elapsed_time").alias("max_elapsed_sec"),
        micros_to_seconds("avg_elapsed_us").alias("avg_elapsed_sec"),
        micros_to_seconds("avg_cpu_us").alias("avg_cpu_sec"),
        "avg_logical_reads",
        "last_execution_time",
        "toxicity_reason",
        "concern",
        "toxicity_score",
        metrics.eviction_statement().alias("eviction_statement"),
        "query_text",
    )


def build_eviction_plan(toxic_statements: DataFrame) -> DataFrame:
    """Build one eviction statement per plan, numbered by descending maximum toxicity score."""
    plans = toxic_statements.groupBy("plan_handle").agg(
        count("*").alias("toxic_rows"),
        F.max(metrics.toxicity_score()).alias("worst_score"),
    )
    sort_keys = [isnull("worst_score"), -col("worst_score"), "plan_handle"]
    order = GlobalOrder(materialize(plans), sort_keys)
    return order.rows.select(
        hex_handle("plan_handle").alias("plan_handle"),
        order.row_number().alias("line_no"),
        "toxic_rows",
        "worst_score",
        metrics.eviction_statement().alias("eviction_statement"),
    )


def write_eviction_script(eviction_plan: DataFrame, script_dir: str) -> None:
    """Write the eviction script to a new directory as text part files, ordered by file name."""
    eviction_plan.orderBy("line_no").select("eviction_statement").write.text(script_dir)


def toxic_plan_callers(
    stats: DataFrame, query_texts: DataFrame, events: DataFrame
) -> DataFrame:
    """Find the clients whose audited statements match the query text of a toxic plan.

    Statements are normalized to the audit table's format before comparison. Each event is counted
    once, even if several plans share its text. The output needs no query text, so each text is
    replaced by its hash on read.
    """

    def hash_statement(text_column: str) -> Column:
        return text_digest(normalize_statement(text_column)).alias("statement")

    toxic_handles = metrics.toxic_only(stats).select("sql_handle").distinct()
    statement_hashes = query_texts.select("sql_handle", hash_statement("query_text"))
    toxic_hashes = (
        statement_hashes.join(toxic_handles, "sql_handle", "left_semi")
        .select("statement")
        .distinct()
    )
    calls = events.select(
        *case_fold_columns(*ACCESS_PATH_COLUMNS),
        hash_statement("text_data"),
        "start_time"
    )
    return (
        skew_join(
            calls,
            broadcast_if_small(materialize(toxic_hashes)),
            ["statement"],
            "left_semi",
        )
        .groupBy(*ACCESS_PATH_COLUMNS)
        .agg(
            count("*").alias("toxic_events"),
            count_distinct("statement").alias("statements"),
            F.max("start_time").alias("last_seen"),
        )
    )
