"""Streaming alerts for idle database access and toxic queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, struct

from auditloom.collection.events import filter_accepted_events
from auditloom.collection.rollup import normalize_summary_name
from auditloom.functions.handles import hex_handle
from auditloom.functions.names import case_fold_columns, is_one_of
from auditloom.operators.joins import broadcast_if_small, skew_join
from auditloom.plans.metrics import toxic_only
from auditloom.plans.triage import exclude_diagnostics
from auditloom.reports.filters import exclude_databases, filter_past_year
from auditloom.settings import Settings
from auditloom.sources.scratch import materialize
from auditloom.sources.stored import MergeOnReadTable
from auditloom.streaming.base import AppendJob, MicroBatchJob


class IdleDatabaseAlerts(AppendJob):
    """Emits an alert for each client access to a database with no client use in the past year.

    Active databases are computed once at startup. The stream is stateless: an alert does not mark
    the database as active, and late events are never dropped.
    """

    name = "idle_database_alerts"
    schema = (
        "source_seq bigint, database_name string, host_name string, login_name string, "
        "start_time timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        summary_df: DataFrame,
        settings: Settings,
        as_of: datetime,
    ):
        super().__init__(spark, store_dir, settings.site)
        # A missing host setting suppresses report output, but it must not suppress alerts.
        self._is_client = ~is_one_of("host_name", settings.infrastructure_hosts)
        active_df = (
            filter_past_year(summary_df, as_of)
            .filter(self._is_client)
            .select(*case_fold_columns("database_name"))
        )
        self._databases_in_use = broadcast_if_small(materialize(active_df.distinct()))

    def transform(self, source_df: DataFrame) -> DataFrame:
        access_df = (
            filter_accepted_events(source_df, self.site)
            .filter(self._is_client)
            .select(
                "source_seq",
                normalize_summary_name("database_name").alias("database_name"),
                *case_fold_columns("host_name", "login_name"),
                "start_time",
            )
        )
        alerts_df = exclude_databases(access_df, self.site.admin_databases).join(
            self._databases_in_use, "database_name", "left_anti"
        )
        return alerts_df.select(access_df.columns)


class ToxicPlanWatch(MicroBatchJob):
    """Tracks queries with toxic statements in incoming statistics, and the worst plan for each."""

    name = "toxic_plan_watch"
    source_table = "query_stats"
    _SCHEMA = (
        "query_hash string, toxic_rows bigint, worst_elapsed_us bigint, worst_plan_handle string, "
        "last_execution_time timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, store_dir: str, sql_text_df: DataFrame):
        super().__init__(spark, store_dir)
        self._workload_handles = materialize(
            exclude_diagnostics(sql_text_df).select("sql_handle")
        )
        self._watch_list = MergeOnReadTable(
            spark, self.folder, self.name, self._SCHEMA, _aggregate_by_query
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return toxic_only(source_df.filter(isnotnull("query_hash"))).select(
            "sql_handle",
            hex_handle("query_hash").alias("query_hash"),
            lit(1).alias("toxic_rows"),
            col("max_elapsed_time").alias("worst_elapsed_us"),
            hex_handle("plan_handle").alias("worst_plan_handle"),
            "last_execution_time",
        )

    def run_cycle(self, batch_df: DataFrame, cycle_id: int) -> None:
        # Run this as a batch join so that adaptive query execution can split a skewed join key.
        findings = skew_join(
            batch_df, self._workload_handles, ["sql_handle"], "left_semi"
        )
        self._watch_list.merge(findings.drop("sql_handle"), [cycle_id])

    def result(self) -> DataFrame:
        return self._watch_list.read()


def _aggregate_by_query(findings: DataFrame) -> DataFrame:
    slowest_first = struct(-col("worst_elapsed_us"), "worst_plan_handle")
    return findings.groupBy("query_hash").agg(
        F.sum("toxic_rows").alias("toxic_rows"),
        F.max("worst_elapsed_us").alias("worst_elapsed_us"),
        min_by("worst_plan_handle", slowest_first).alias("worst_plan_handle"),
        F.max("last_execution_time").alias("last_execution_time"),
    )
