"""The standard database access reports: the access report and the transaction summary."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, isnull

from auditloom.collection.rollup import count_hourly_calls
from auditloom.functions.names import case_fold_columns
from auditloom.reports import filters, ignore_rules
from auditloom.settings import Settings
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS


def access_report(
    summary: DataFrame, settings: Settings, as_of: datetime, database_pattern: str = ""
) -> DataFrame:
    """Report the last access time and peak hourly hits per access path over the past year.

    Returns one row per access path with legitimate activity and no matching ignore rule, sorted by
    path. ``peak_hourly_hits`` comes from the path's busiest hour, not necessarily its latest.
    """
    actions = filters.filter_recent_legit_actions(summary, settings, as_of)
    actions = filters.filter_database_by_pattern(actions, database_pattern)
    actions = ignore_rules.exclude_ignored_names(actions, settings)
    access_paths = actions.groupBy(*case_fold_columns(*ACCESS_PATH_COLUMNS)).agg(
        F.max("date_hour").alias("last_access"), F.max("hits").alias("peak_hourly_hits")
    )
    # Referencing an aggregate (never null here) prevents predicate pushdown below the groupBy,
    # so the patterns are evaluated once per access path instead of once per hourly row.
    ignore_flags = array(
        isnull("last_access"), *ignore_rules.build_pattern_predicates(settings)
    )
    return access_paths.filter(~array_max(ignore_flags)).orderBy(*ACCESS_PATH_COLUMNS)


def transaction_summary(
    events: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Count hourly calls per access path from raw events; ``settings`` limits it to client hosts."""
    return count_hourly_calls(
        events.filter(filters.is_client_host(settings)) if settings else events
    )
