"""Inspect active requests and select the running plans to exclude from triage."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auditloom.functions.handles import hex_handle
from auditloom.functions.names import is_one_of
from auditloom.operators.joins import broadcast_if_small, skew_join


def running_plan_programs(
    requests: DataFrame, sessions: DataFrame, monitoring_programs: Collection[str]
) -> DataFrame:
    """Left join each request to its session's program name and flag monitoring programs."""
    return skew_join(requests, sessions, ["session_id"], "left").select(
        "session_id",
        hex_handle("plan_handle").alias("plan_handle"),
        "program_name",
        is_one_of("program_name", monitoring_programs).alias("is_monitoring"),
    )


def filter_own_requests(requests: DataFrame, session_id: int) -> DataFrame:
    """Return requests from the session that took the snapshot."""
    return requests.filter(col("session_id") == session_id)


def filter_requests_by_program(
    requests: DataFrame, sessions: DataFrame, programs: Collection[str]
) -> DataFrame:
    """Return requests from any of the given programs."""
    matching_sessions = sessions.filter(is_one_of("program_name", programs))
    return skew_join(requests, matching_sessions, ["session_id"], "left_semi")


def exclude_running_plans(stats: DataFrame, requests: DataFrame) -> DataFrame:
    """Exclude statements whose ``plan_handle`` appears in ``requests``."""
    plan_handles = broadcast_if_small(requests.select("plan_handle")).distinct()
    return skew_join(stats, plan_handles, ["plan_handle"], "left_anti")
