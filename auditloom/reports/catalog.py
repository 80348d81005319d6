"""Reports that join the usage summary with the server's database catalog.

The summary is always pre-aggregated to a few rows per database, so high-traffic databases do not
skew the join.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from auditloom.collection.events import in_user_database
from auditloom.collection.rollup import normalize_summary_name
from auditloom.functions.names import fold, case_fold_columns
from auditloom.functions.numbers import coalesce_zero
from auditloom.functions.times import (
    day_label,
    day_of,
    timestamp_ntz_literal,
    years_before,
)
from auditloom.reports import filters
from auditloom.settings import Settings

OFFLINE_STATE = 6


def find_unused_databases(
    catalog: DataFrame,
    summary: DataFrame,
    system_databases: Iterable[str] = filters.SYSTEM_DATABASES,
) -> DataFrame:
    """Find databases with no summary rows for any date or host; offline ones get a name suffix."""
    used_databases = summary.select(_database_key()).distinct()
    offline_suffix = when(col("db_state") == OFFLINE_STATE, " (offline)").otherwise("")
    return (
        filters.exclude_databases(catalog, system_databases)
        .select("*", _database_key())
        .join(used_databases, "database_key", "left_anti")
        .select(
            concat("database_name", offline_suffix).alias("database_name"), "db_state"
        )
    )


def compute_database_trends(
    catalog: DataFrame,
    summary: DataFrame,
    database: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compute a database's daily hits from ``start`` to ``end`` inclusive, labelled ``mm/dd/yy``.

    Returns one row with null date and hits if the database was never used, and no rows if it was
    used only outside the range. Only the range is scanned; the existence check for any activity
    stops at the first row.
    """
    history = filters.filter_database(summary, database)
    daily_hits = _aggregate_daily_hits(
        filters.between(history, start, end), day_of("date_hour")
    )
    return (
        _join_activity(filters.filter_database(catalog, database), daily_hits)
        .filter(isnotnull("event_date") | ~history.exists())
        .select("database_name", day_label("event_date").alias("fixed_date"), "hits")
    )


def all_database_trends(
    catalog: DataFrame, summary: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Like :func:`compute_database_trends`, but for all user databases, with unformatted dates."""
    # Out-of-range hours are grouped under a null date, so the same scan also detects any activity.
    event_date = when(
        col("date_hour").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        ),
        day_of("date_hour"),
    )
    return (
        _join_activity(
            catalog.filter(in_user_database()),
            _aggregate_daily_hits(summary, event_date),
        )
        .filter(isnotnull("event_date") | isnull("hits"))
        .select("database_name", "event_date", "hits")
    )


def find_decommission_candidates(
    catalog: DataFrame, summary: DataFrame, settings: Settings, as_of: datetime
) -> DataFrame:
    """Classify each user database as never used, infrastructure-only, stale or active."""
    is_legitimate = filters.is_legitimate(settings)
    is_recent = col("is_legitimate") & (
        col("date_hour") > timestamp_ntz_literal(years_before(as_of))
    )
    usage = (
        summary.withColumn("is_legitimate", is_legitimate)
        .groupBy(_database_key())
        .agg(
            lit(True).alias("is_used"),
            F.max(when(col("is_legitimate"), col("date_hour"))).alias("last_access"),
            F.sum(when(is_recent, col("hits"))).alias("year_hits"),
            count_distinct(when(is_recent, fold("login_name"))).alias("year_logins"),
        )
    )
    usage_grade = (
        when(isnull("is_used"), "never_used")
        .when(isnull("last_access"), "infrastructure_only")
        .when(col("year_logins") == 0, "stale")
        .otherwise("active")
    )
    excluded_databases = [*filters.SYSTEM_DATABASES, *settings.site.admin_databases]
    user_databases = filters.exclude_databases(catalog, excluded_databases)
    return _join_activity(user_databases, usage).select(
        "database_name",
        "db_state",
        usage_grade.alias("usage_grade"),
        "last_access",
        coalesce_zero("year_hits").alias("year_hits"),
        coalesce_zero("year_logins").alias("year_logins"),
    )


def uncatalogued_databases(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Find databases with recorded activity that match no full or truncated catalog name."""
    name_variants = array(
        fold("database_name"), normalize_summary_name("database_name")
    )
    catalog_names = catalog.select(explode(name_variants).alias("database_name"))
    return (
        summary.groupBy(*case_fold_columns("database_name"))
        .agg(
            F.min("date_hour").alias("first_access"),
            F.max("date_hour").alias("last_access"),
            F.sum("hits").alias("hits"),
            count_distinct(fold("login_name")).alias("logins"),
        )
        .join(catalog_names, "database_name", "left_anti")
    )


def _aggregate_daily_hits(summary: DataFrame, event_date: Column) -> DataFrame:
    grouped = summary.groupBy(_database_key(), event_date.alias("event_date"))
    return grouped.agg(F.sum("hits").alias("hits"))


def _join_activity(catalog: DataFrame, activity: DataFrame) -> DataFrame:
    return catalog.select("*", _database_key()).join(activity, "database_key", "left")


def _database_key() -> Column:
    return fold("database_name").alias("database_key")
