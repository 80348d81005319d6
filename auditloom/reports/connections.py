"""Reconstruct client connection sessions from the trace's object access events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from auditloom.functions.names import case_fold_columns
from auditloom.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    merge_spans,
    compute_peak_overlap,
)

# The server reuses SPIDs, so only an inactivity gap separates connections with the same key.
_CONNECTION_KEY = ("host_name", "login_name", "spid")


def sessionize_connections(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per session with its time range, event count and distinct database count."""
    database_count = count_distinct("database_name").alias("database_count")
    return merge_spans(
        _build_spans_by_database(events, gap), _CONNECTION_KEY, gap, database_count
    )


def compute_peak_concurrency(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute each database's session count, peak concurrency and earliest peak time."""
    sessions = merge_spans(
        _build_spans_by_database(events, gap), ["database_name", *_CONNECTION_KEY], gap
    )
    return compute_peak_overlap(sessions, "database_name")


def _build_spans_by_database(events: DataFrame, gap: timedelta) -> DataFrame:
    normalized = events.select(
        *case_fold_columns("database_name", "host_name", "login_name"),
        "spid",
        "start_time"
    )
    return build_activity_spans(normalized, ["database_name", *_CONNECTION_KEY], gap)
