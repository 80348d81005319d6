"""Streaming jobs.

Each job reads one table in ``data_dir`` as a file stream, by default until all available files are
processed, and returns its stored output. Reuse the same ``store_dir`` to resume without data loss or
double counting; without one, the stream starts from scratch in the session's checkpoint directory.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditloom import defaults
from auditloom.settings import SiteConfig
from auditloom.sources.scratch import new_folder
from auditloom.sources.tables import Tables, get_table_path
from auditloom.streaming.activity import LastAccess, LoginSessions
from auditloom.streaming.alerts import IdleDatabaseAlerts, ToxicPlanWatch
from auditloom.streaming.base import Intake, StreamJob
from auditloom.streaming.collection import Ingest, RunningSummary
from auditloom.streaming.counts import WatermarkedHourlyCounts, HourlyCounts

_DEFAULT_SOURCE_OPTIONS = Intake()


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    intake: Intake = _DEFAULT_SOURCE_OPTIONS,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Append accepted events from incoming trace files to the audit table, exactly once."""
    return _run_stream(
        Ingest(spark, _resolve_store_dir(spark, store_dir), site), data_dir, intake
    )


def stream_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    intake: Intake = _DEFAULT_SOURCE_OPTIONS,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Ingest incoming trace files and update the hourly summary, including all late events."""
    job = RunningSummary(
        spark, _resolve_store_dir(spark, store_dir), site, opening_dir=data_dir
    )
    return _run_stream(job, data_dir, intake)


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    intake: Intake = _DEFAULT_SOURCE_OPTIONS,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Maintain access counts per hour, database and application, including all late events."""
    return _run_stream(
        HourlyCounts(spark, _resolve_store_dir(spark, store_dir), site),
        data_dir,
        intake,
    )


def stream_closed_hour_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: str = "2 hours",
    store_dir: str | None = None,
    intake: Intake = _DEFAULT_SOURCE_OPTIONS,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Emit each hour's access counts once, when the watermark passes it, and drop later arrivals."""
    return _run_stream(
        WatermarkedHourlyCounts(
            spark, _resolve_store_dir(spark, store_dir), site, lateness
        ),
        data_dir,
        intake,
    )


def future_dated_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the future-dated events quarantined by the closed-hour counts stream."""
    return WatermarkedHourlyCounts(spark, store_dir, defaults.SITE).future_events()


def stream_last_access(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    intake: Intake = _DEFAULT_SOURCE_OPTIONS,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Maintain the first hour, last hour, peak hour and total hits for each access path."""
    return _run_stream(
        LastAccess(spark, _resolve_store_dir(spark, store_dir), site), data_dir, intake
    )


def stream_login_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    intake: Intake = _DEFAULT_SOURCE_OPTIONS,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Sessionize activity per login and host, merging sessions that late events connect."""
    return _run_stream(
        LoginSessions(spark, _resolve_store_dir(spark, store_dir), site),
        data_dir,
        intake,
    )


def stream_idle_database_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    store_dir: str | None = None,
    intake: Intake = _DEFAULT_SOURCE_OPTIONS,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Raise an alert whenever a client accesses a database that has been idle for a year."""
    tables = Tables(spark, data_dir, site)
    summary = tables["stored_summary"]
    settings = tables.settings()
    job = IdleDatabaseAlerts(
        spark, _resolve_store_dir(spark, store_dir), summary, settings, as_of
    )
    return _run_stream(job, data_dir, intake)


def stream_toxic_plan_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    intake: Intake = _DEFAULT_SOURCE_OPTIONS,
) -> DataFrame:
    """Monitor incoming plan statistics and maintain a list of queries flagged as toxic."""
    job = ToxicPlanWatch(
        spark, _resolve_store_dir(spark, store_dir), Tables(spark, data_dir)["sql_text"]
    )
    return _run_stream(job, data_dir, intake)


def _resolve_store_dir(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or new_folder(spark, "streams")


def _run_stream(job: StreamJob, data_dir: str, intake: Intake) -> DataFrame:
    source_dir = intake.source_dir or get_table_path(data_dir, job.source_table)
    return job.run(replace(intake, source_dir=source_dir))
