"""Database workload reports based on audited SQL statements.

Statements are normalized to the form stored in the audit table, so these reports return the same
results for the raw trace and the stored audit.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

from auditloom.collection.events import normalize_statement
from auditloom.functions.names import fold, case_fold_columns
from auditloom.functions.statements import object_names, statement_shape

# Sketches are merged in two stages, first into this many groups, so that no task reads them all.
_SKETCH_GROUPS = 256


def summarize_object_usage(events: DataFrame) -> DataFrame:
    """Return the event count, distinct logins and last access per database and referenced table."""
    object_references = events.select(
        *case_fold_columns("database_name", "login_name"),
        "start_time",
        explode(object_names(normalize_statement())).alias("object_name"),
    )
    return object_references.groupBy("database_name", "object_name").agg(
        count("*").alias("event_count"),
        count_distinct("login_name").alias("logins"),
        F.max("start_time").alias("last_seen"),
    )


def summarize_statement_shapes(events: DataFrame) -> DataFrame:
    """Group each database's statements that differ only in their literals.

    A high ``variants`` count indicates an unparameterized query. Identical statements are
    pre-aggregated, so the shape of each is computed only once.
    """
    statement_counts = (
        events.filter(isnotnull("text_data"))
        .groupBy(
            fold("database_name").alias("database_name"),
            normalize_statement().alias("text"),
        )
        .count()
    )
    return statement_counts.groupBy(
        "database_name", statement_shape("text").alias("shape")
    ).agg(F.sum("count").alias("event_count"), count("*").alias("variants"))


def approx_frequent_statements(
    events: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find statements that account for at least ``min_share`` of the events, in a single pass.

    There are no false negatives. Counts are never underestimated, and any overestimate is less than
    ``min_share / 2`` of the total event count. Only fixed-size frequent-item sketches are shuffled.
    """
    # A sketch that tracks n items overestimates a count by less than 3/n of all events.
    max_items_tracked = math.ceil(6 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        events.filter(isnotnull("text_data"))
        .select(
            (spark_partition_id() % _SKETCH_GROUPS).alias("group"),
            normalize_statement().alias("text"),
        )
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", "text", lit(max_items_tracked)
            ).alias("sketch"),
            count("*").alias("events"),
        )
    )
    # Group by a constant so that tasks with no sketches skip the merge, which fails on empty input.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", lit(max_items_tracked)).alias(
            "sketch"
        ),
        F.sum("events").alias("total_events"),
    )
    top_items = call_function("approx_top_k_estimate", "sketch", lit(top_k))
    return (
        merged_sketch.select(inline(top_items), "total_events")
        .filter(col("count") / col("total_events") >= min_share)
        .select(
            col("item").alias("statement_text"),
            col("count").alias("approx_events"),
            "total_events",
        )
    )
