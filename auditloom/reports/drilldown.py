"""Three drill-down reports for a single database, each identified by a ``result_set`` label."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from auditloom.functions.names import case_fold_columns
from auditloom.reports import filters
from auditloom.settings import Settings
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS, SUMMARY_KEY


def get_database_activity(summary: DataFrame, database: str) -> DataFrame:
    """Return all of a database's summary rows as stored, newest first."""
    return _get_hourly_rows(summary, database, "#TransSummary")


def get_database_legit_activity(
    summary: DataFrame, settings: Settings, database: str
) -> DataFrame:
    """Return a database's summary rows excluding infrastructure traffic, newest first."""
    return _get_hourly_rows(
        filters.filter_legit_actions(summary, settings), database, "#LegitActions"
    )


def get_database_recent_users(
    summary: DataFrame, settings: Settings, database: str, as_of: datetime
) -> DataFrame:
    """Return the hosts and logins that used a database in the past year, most recent first.

    Unlike the access report, this includes the hour exactly one year before ``as_of``.
    """
    actions = filters.filter_database(
        filters.filter_legit_actions(summary, settings), database
    )
    users = (
        filters.filter_past_year(actions, as_of, inclusive=True)
        .groupBy(*case_fold_columns("host_name", "login_name"))
        .agg(F.max("date_hour").alias("last_access"))
    )
    return tag_result(users, "#PastYear").orderBy(
        desc("last_access"), "host_name", "login_name"
    )


def tag_result(df: DataFrame, label: str) -> DataFrame:
    """Prepend a constant ``result_set`` column containing ``label``."""
    return df.select(lit(label).alias("result_set"), "*")


def _get_hourly_rows(summary: DataFrame, database: str, label: str) -> DataFrame:
    hourly_hits = filters.filter_database(summary, database).select(
        *SUMMARY_KEY, "hits"
    )
    # Sort by the full key so that a single busy hour can be split across partitions.
    return tag_result(hourly_hits, label).orderBy(
        desc("date_hour"), *ACCESS_PATH_COLUMNS
    )
