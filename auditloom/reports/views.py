"""Spark SQL views and functions for the standard audit reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditloom.collection.audit import read_retained_events
from auditloom.reports.access import transaction_summary
from auditloom.reports.catalog import find_unused_databases
from auditloom.reports.filters import filter_legit_actions
from auditloom.settings import INSTANCE_NAME
from auditloom.sources.schemas import SUMMARY_KEY
from auditloom.sources.tables import Tables

# Aggregate the settings into one small map. A subquery correlated on the argument would add a join
# to every query that calls the function.
_SETTING_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION audit_setting(setting STRING, fallback STRING DEFAULT NULL)
RETURNS STRING
RETURN coalesce(
    try_element_at(
        (
            SELECT map_from_entries(collect_list(struct(name, value)))
            FROM (
                SELECT lower(rtrim(param_name)) AS name, min(param_value) AS value
                FROM audit_settings
                GROUP BY name
            )
        ),
        lower(rtrim(setting))
    ),
    fallback
)
"""

_TRENDS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION database_trends(
    wanted STRING, period_start TIMESTAMP_NTZ, period_end TIMESTAMP_NTZ
)
RETURNS TABLE (database_name STRING, fixed_date STRING, hits BIGINT)
RETURN
    SELECT listed.database_name, date_format(days.event_date, 'MM/dd/yy'), days.hits
    FROM db_catalog AS listed
    LEFT JOIN (
        SELECT
            lower(rtrim(database_name)) AS database_key,
            date(date_hour) AS event_date,
            sum(hits) AS hits
        FROM stored_summary
        WHERE lower(rtrim(database_name)) = lower(rtrim(wanted))
            AND date_hour BETWEEN period_start AND period_end
        GROUP BY database_key, event_date
    ) AS days ON days.database_key = lower(rtrim(listed.database_name))
    LEFT JOIN (
        SELECT lower(rtrim(database_name)) AS database_key
        FROM stored_summary
        WHERE lower(rtrim(database_name)) = lower(rtrim(wanted))
        LIMIT 1
    ) AS any_use ON any_use.database_key = lower(rtrim(listed.database_name))
    WHERE lower(rtrim(listed.database_name)) = lower(rtrim(wanted))
        AND (days.event_date IS NOT NULL OR any_use.database_key IS NULL)
"""

_OVERVIEW_SQL = """
SELECT report_name, row_count, total_hits, audit_setting(:instance) AS instance_name
FROM (
    SELECT 'legit_actions', count(*), sum(hits) FROM legit_actions
    UNION ALL
    SELECT 'transaction_summary', count(*), sum(calls) FROM transaction_summary
    UNION ALL
    SELECT 'unused_databases', count(*), NULL FROM unused_databases
    UNION ALL
    SELECT 'database_trends', count(*), sum(hits)
    FROM database_trends(:database, CAST(:start AS TIMESTAMP_NTZ), CAST(:end AS TIMESTAMP_NTZ))
) AS reports (report_name, row_count, total_hits)
"""


def register_sql(tables: Tables) -> None:
    """Register a data directory's reports as temporary views and SQL functions.

    * The views ``legit_actions``, ``transaction_summary`` and ``unused_databases``, which use the
      settings as of registration, and the tables ``stored_summary``, ``db_catalog`` and
      ``audit_settings``.
    * The table function ``database_trends(database, start, end)``.
    * The scalar function ``audit_setting(name [, fallback])``.
    """
    settings = tables.settings()
    summary = tables["stored_summary"]
    catalog = tables["db_catalog"]
    views = {
        "stored_summary": summary,
        "db_catalog": catalog,
        "audit_settings": tables["audit_settings"],
        "legit_actions": filter_legit_actions(summary, settings).select(
            *SUMMARY_KEY, "hits"
        ),
        "transaction_summary": transaction_summary(
            read_retained_events(tables), settings
        ),
        "unused_databases": find_unused_databases(catalog, summary),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    tables.spark.sql(_SETTING_FUNCTION_SQL)
    tables.spark.sql(_TRENDS_FUNCTION_SQL)


def get_report_overview(
    spark: SparkSession, database: str, start: datetime, end: datetime
) -> DataFrame:
    """Query the row count and total hits of each report registered by :func:`register_sql`."""
    query_params = {
        "instance": INSTANCE_NAME,
        "database": database,
        "start": start.isoformat(),
        "end": end.isoformat(),
    }
    return spark.sql(_OVERVIEW_SQL, args=query_params)
