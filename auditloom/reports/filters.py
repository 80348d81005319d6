"""Row filters shared by the reports, implemented as scan predicates rather than joins."""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from auditloom.functions.names import name_equals, is_one_of
from auditloom.functions.patterns import name_matches
from auditloom.functions.times import timestamp_ntz_literal, years_before
from auditloom.settings import IGNORE_HOST, INSTANCE_NAME, MONITORING_SERVER, Settings
from auditloom.sources.partitions import prune_date_partitions

log = logging.getLogger(__name__)

# SQL Server's built-in databases.
SYSTEM_DATABASES = ("master", "model", "msdb", "tempdb")


def is_client_host(settings: Settings) -> Column:
    """Return a predicate for hosts other than the monitoring server and the audited server.

    Unless both are configured, client hosts cannot be identified and the predicate is always false.
    """
    if not settings.knows_infrastructure:
        log.warning(
            "No use counts until %s and %s are set.", MONITORING_SERVER, INSTANCE_NAME
        )
        return lit(False)
    return ~is_one_of("host_name", settings.infrastructure_hosts)


def is_legitimate(settings: Settings) -> Column:
    """Return a predicate for legitimate activity: a client host accessing a non-admin database."""
    return is_client_host(settings) & ~is_one_of(
        "database_name", settings.site.admin_databases
    )


def filter_legit_actions(summary: DataFrame, settings: Settings) -> DataFrame:
    """Filter the summary to legitimate activity, leaving the stored values unchanged."""
    return summary.filter(is_legitimate(settings))


def exclude_databases(df: DataFrame, databases: Iterable[str]) -> DataFrame:
    """Drop rows for the given databases."""
    return df.filter(~is_one_of("database_name", databases))


def exclude_ignored_hosts(df: DataFrame, settings: Settings) -> DataFrame:
    """Drop rows whose host is missing or on the ignore list."""
    return df.filter(~is_one_of("host_name", ["", *settings.values(IGNORE_HOST)]))


def filter_database(df: DataFrame, database: str) -> DataFrame:
    """Filter to one database. Stores are sorted by database, so the scan skips most other data."""
    return df.filter(name_equals("database_name", database))


def filter_database_by_pattern(df: DataFrame, pattern: str = "") -> DataFrame:
    """Keep rows whose database name fully matches ``pattern``; a blank pattern keeps all rows."""
    return (
        df.filter(name_matches("database_name", pattern)) if pattern.strip(" ") else df
    )


def between(summary: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter the summary to the time range from ``start`` to ``end`` inclusive."""
    pruned = prune_date_partitions(summary, start.date(), end.date())
    return pruned.filter(
        col("date_hour").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )


def filter_past_year(
    summary: DataFrame, as_of: datetime, inclusive: bool = False
) -> DataFrame:
    """Keep summary rows later than ``as_of`` minus one calendar year, with no upper bound."""
    date_hour = col("date_hour")
    cutoff = years_before(as_of)
    pruned = prune_date_partitions(summary, cutoff.date())
    return pruned.filter(
        date_hour >= timestamp_ntz_literal(cutoff)
        if inclusive
        else date_hour > timestamp_ntz_literal(cutoff)
    )


def filter_recent_legit_actions(
    summary: DataFrame, settings: Settings, as_of: datetime
) -> DataFrame:
    """Return the past year's legitimate activity, which is the input to most reports."""
    return filter_past_year(filter_legit_actions(summary, settings), as_of)
