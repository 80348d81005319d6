"""Read-only report jobs. Each reads its input tables from ``data_dir``.

*Legitimate* activity excludes the administrative databases and traffic from the monitoring server
and the audited server itself. *The past year* is relative to ``as_of``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditloom import defaults
from auditloom.collection.audit import read_retained_events
from auditloom.collection.events import filter_accepted_events, select_batch
from auditloom.collection.rollup import normalize_summary, to_summary_rows
from auditloom.functions.times import years_before
from auditloom.reports import (
    access,
    audience,
    capacity,
    catalog,
    connections,
    drilldown,
    filters,
    ignore_rules,
    logins,
    paths,
    statements,
    views,
)
from auditloom.settings import SiteConfig
from auditloom.sources.schemas import SUMMARY_KEY
from auditloom.sources.tables import Tables


def access_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    pattern: str = "",
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Report each database's clients in the past year, with last access time and usage volume.

    Infrastructure traffic and ignored names are excluded. ``pattern`` limits the report to
    matching databases; an empty pattern matches all.
    """
    tables = Tables(spark, data_dir, site)
    return access.access_report(
        tables["stored_summary"], tables.settings(), as_of, pattern
    )


def access_report_by_pattern(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    pattern: str = defaults.DATABASE_PATTERN,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Run the access report for databases matching ``pattern``."""
    return access_report(spark, data_dir, as_of=as_of, pattern=pattern, site=site)


def ignore_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much activity each ignore rule excludes, to find unused or overly broad rules."""
    tables = Tables(spark, data_dir)
    return ignore_rules.ignore_rule_coverage(
        tables["stored_summary"], tables.settings()
    )


def ignore_rule_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    min_databases: int = 5,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Find clients in the access report that use many databases and may need an ignore rule."""
    report = access_report(spark, data_dir, as_of=as_of, site=site)
    return ignore_rules.find_ignore_rule_candidates(report, min_databases)


def legit_actions(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Return the hourly summary, excluding administrative databases and infrastructure traffic."""
    tables = Tables(spark, data_dir, site)
    actions = filters.filter_legit_actions(tables["stored_summary"], tables.settings())
    return actions.select(*SUMMARY_KEY, "hits")


def transaction_summary(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Count calls per hour and client across all audited events, excluding infrastructure hosts."""
    tables = Tables(spark, data_dir, site)
    return access.transaction_summary(read_retained_events(tables), tables.settings())


def transaction_summary_all_hosts(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Count calls per hour and client in legacy mode: latest batch only, including all hosts."""
    latest_batch = select_batch(Tables(spark, data_dir)["trace_events"])
    return access.transaction_summary(filter_accepted_events(latest_batch, site))


def sql_report_views(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = defaults.DATABASE,
    start: datetime = defaults.TREND_START,
    end: datetime = defaults.TREND_END,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Register the standard reports in Spark SQL and query their row counts and total hits."""
    views.register_sql(Tables(spark, data_dir, site))
    return views.get_report_overview(spark, database, start, end)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Run a Spark SQL statement against the standard reports, the summary and the catalog."""
    views.register_sql(Tables(spark, data_dir, site))
    return spark.sql(statement)


def database_activity(
    spark: SparkSession, data_dir: str, *, database: str = defaults.DATABASE
) -> DataFrame:
    """List all hourly summary rows for one database, newest first."""
    return drilldown.get_database_activity(
        Tables(spark, data_dir)["stored_summary"], database
    )


def database_legit_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = defaults.DATABASE,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """List the legitimate hourly summary rows for one database, newest first."""
    tables = Tables(spark, data_dir, site)
    return drilldown.get_database_legit_activity(
        tables["stored_summary"], tables.settings(), database
    )


def database_recent_users(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = defaults.DATABASE,
    as_of: datetime = defaults.AS_OF,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """List the hosts and logins that used one database in the past year, most recent first."""
    tables = Tables(spark, data_dir, site)
    summary = tables["stored_summary"]
    return drilldown.get_database_recent_users(
        summary, tables.settings(), database, as_of
    )


def unused_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user databases with no activity in the summary, flagging those that are offline."""
    tables = Tables(spark, data_dir)
    return catalog.find_unused_databases(tables["db_catalog"], tables["stored_summary"])


def database_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = defaults.DATABASE,
    start: datetime = defaults.TREND_START,
    end: datetime = defaults.TREND_END,
) -> DataFrame:
    """Return one database's daily hits between ``start`` and ``end``, inclusive."""
    tables = Tables(spark, data_dir)
    summary = tables["stored_summary"]
    return catalog.compute_database_trends(
        tables["db_catalog"], summary, database, start, end
    )


def all_database_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime = defaults.AS_OF,
) -> DataFrame:
    """Return daily hits for every user database, by default for the year up to ``end``."""
    tables = Tables(spark, data_dir)
    start = start or years_before(end)
    return catalog.all_database_trends(
        tables["db_catalog"], tables["stored_summary"], start, end
    )


def decommission_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Classify every user database by usage, to decide which to decommission before a migration."""
    tables = Tables(spark, data_dir, site)
    summary = tables["stored_summary"]
    return catalog.find_decommission_candidates(
        tables["db_catalog"], summary, tables.settings(), as_of
    )


def uncatalogued_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find databases with recorded activity that are no longer in the catalog."""
    tables = Tables(spark, data_dir)
    return catalog.uncatalogued_databases(
        tables["db_catalog"], tables["stored_summary"]
    )


def top_database_users(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    count: int = 5,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """List each database's most active logins in the past year, as points of contact."""
    tables = Tables(spark, data_dir, site)
    actions = filters.filter_recent_legit_actions(
        tables["stored_summary"], tables.settings(), as_of
    )
    return audience.get_top_database_users(actions, count)


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts, logins and clients per database and month."""
    return audience.approx_distinct_clients(Tables(spark, data_dir)["stored_summary"])


def approx_rolling_logins(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Estimate each database's active logins over a rolling window, to track its user base."""
    return audience.approx_rolling_logins(
        legit_actions(spark, data_dir, site=site), days
    )


def monthly_usage_totals(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Sum legitimate usage by month, database and application, with subtotals and a grand total."""
    return capacity.monthly_usage_totals(legit_actions(spark, data_dir, site=site))


def maintenance_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    hours: int = 4,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Find each database's lowest-traffic hours of the week, for scheduling maintenance."""
    tables = Tables(spark, data_dir, site)
    actions = filters.filter_recent_legit_actions(
        tables["stored_summary"], tables.settings(), as_of
    )
    return capacity.find_maintenance_windows(actions, hours)


def usage_spikes(
    spark: SparkSession, data_dir: str, *, factor: int = 5, baseline_days: int = 28
) -> DataFrame:
    """Flag days on which a database's load spiked to ``factor`` times its trailing average."""
    return capacity.usage_spikes(
        Tables(spark, data_dir)["stored_summary"], factor, baseline_days
    )


def database_growth_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.FORECAST_BASE_YEAR,
    days_ahead: int = 90,
) -> DataFrame:
    """Forecast each database's daily load from a one-year trend, for capacity planning."""
    summary = Tables(spark, data_dir)["stored_summary"]
    return capacity.database_growth_forecast(summary, year, days_ahead)


def connection_sessions(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Sessionize events into client connections, so that usage can be measured in sessions."""
    accepted_events = filter_accepted_events(
        Tables(spark, data_dir)["trace_events"], site
    )
    return connections.sessionize_connections(accepted_events)


def peak_concurrency(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Compute each database's peak concurrent connections, for sizing its target server."""
    accepted_events = filter_accepted_events(
        Tables(spark, data_dir)["trace_events"], site
    )
    return connections.compute_peak_concurrency(accepted_events)


def shared_logins(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Find logins used from multiple hosts in the same hour, a sign of shared credentials."""
    return logins.shared_logins(legit_actions(spark, data_dir, site=site))


def new_access_paths(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Find access paths in the new trace that are not in the summary."""
    tables = Tables(spark, data_dir)
    events = filter_accepted_events(tables["trace_events"], site)
    return paths.new_access_paths(events, tables["stored_summary"])


def lapsed_access_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    min_days: int = 5,
    factor: int = 2,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Find regular clients that have become inactive, e.g. after losing access in a migration.

    Uses the full history of legitimate activity, from the summary and any trace not yet summarized.
    """
    tables = Tables(spark, data_dir, site)
    summary = normalize_summary(tables["stored_summary"])
    if "trace_events" in tables:
        summary = summary.unionByName(
            to_summary_rows(filter_accepted_events(tables["trace_events"], site))
        )
    actions = filters.filter_legit_actions(summary, tables.settings())
    return paths.lapsed_access_paths(actions, as_of, min_days, factor)


def dormant_logins(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """List the enabled database logins unused in the past year, which need not be migrated."""
    tables = Tables(spark, data_dir)
    return logins.dormant_logins(
        tables["host_principals"], tables["stored_summary"], as_of
    )


def disabled_login_activity(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Find audited activity by logins that the account inventory records as disabled."""
    tables = Tables(spark, data_dir, site)
    return logins.disabled_login_activity(
        tables["host_principals"], read_retained_events(tables)
    )


def object_usage(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Report which tables in each database are still used, and by how many logins."""
    return statements.summarize_object_usage(
        read_retained_events(Tables(spark, data_dir, site))
    )


def statement_shapes(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Group statements that differ only in literals, to find sources of plan cache bloat."""
    return statements.summarize_statement_shapes(
        read_retained_events(Tables(spark, data_dir, site))
    )


def approx_frequent_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.001,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Find the most frequent statements in the trace, with approximate counts."""
    events = read_retained_events(Tables(spark, data_dir, site))
    return statements.approx_frequent_statements(events, min_share)
