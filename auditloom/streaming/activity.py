"""Streaming client activity metrics: access path usage and login sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from auditloom.collection.events import filter_accepted_events
from auditloom.collection.rollup import to_summary_rows, sum_hits
from auditloom.collection.summary import SummaryTable
from auditloom.functions.names import fold, case_fold_columns, coalesce_empty
from auditloom.functions.times import day_of
from auditloom.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from auditloom.settings import SiteConfig
from auditloom.sources.schemas import (
    ACCESS_PATH_COLUMNS,
    ACCESS_PATH_SCHEMA,
    SUMMARY_KEY,
)
from auditloom.sources.scratch import Scratch
from auditloom.sources.stored import DatePartitionedTable, MergeOnReadTable
from auditloom.streaming.base import MicroBatchJob

_CLIENT_KEY = ("host_name", "login_name")


class LastAccess(MicroBatchJob):
    """Tracks the first and last access hour, total hits and peak hourly hits per access path.

    An hour's hits may span several micro-batches, so they are first summed in an hourly table.
    Counts only increase, so a path's peak is the maximum of its old peak and the updated totals.
    """

    name = "last_access"
    _SCHEMA = (
        f"{ACCESS_PATH_SCHEMA}, first_access timestamp_ntz, last_access timestamp_ntz, "
        "total_hits bigint, peak_hourly_hits bigint"
    )

    def __init__(
        self, spark: SparkSession, store_dir: str, site: SiteConfig = SiteConfig()
    ):
        super().__init__(spark, store_dir, site)
        self._hours = SummaryTable(spark, self.folder)
        self._paths = MergeOnReadTable(
            spark, self.folder, "access_paths", self._SCHEMA, _aggregate_by_access_path
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return to_summary_rows(filter_accepted_events(source_df, self.site))

    def run_cycle(self, batch_df: DataFrame, cycle_id: int) -> None:
        with Scratch(self.spark) as scratch:
            new_hits_df = scratch.table(sum_hits(batch_df))
            self._hours.merge(new_hits_df, [cycle_id])
            access_df = new_hits_df.select(
                *ACCESS_PATH_COLUMNS,
                col("date_hour").alias("first_access"),
                col("date_hour").alias("last_access"),
                col("hits").alias("total_hits"),
            )
            affected_df, _ = self._hours.read_near(new_hits_df)
            totals_df = affected_df.join(new_hits_df, list(SUMMARY_KEY), "left_semi")
            peaks_df = totals_df.select(
                *ACCESS_PATH_COLUMNS, col("hits").alias("peak_hourly_hits")
            )
            self._paths.merge(
                access_df.unionByName(peaks_df, allowMissingColumns=True), [cycle_id]
            )

    def result(self) -> DataFrame:
        return self._paths.read()


class LoginSessions(MicroBatchJob):
    """Sessionizes events by host and login. Late events of any age can extend or merge sessions.

    Stored sessions are split at midnight so that a micro-batch rewrites only the days it has events
    for, even if an event bridges months-long sessions. The daily segments are merged on read.
    """

    name = "login_sessions"
    _SCHEMA = (
        "host_name string, login_name string, session_start timestamp_ntz, "
        "session_end timestamp_ntz, event_count bigint"
    )

    def __init__(
        self, spark: SparkSession, store_dir: str, site: SiteConfig = SiteConfig()
    ):
        super().__init__(spark, store_dir, site)
        self._pieces = DatePartitionedTable(
            spark,
            self.folder,
            "daily_sessions",
            self._SCHEMA,
            _merge_spans_by_day,
            time="session_start",
            order=_CLIENT_KEY,
            merge_hours=24,
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        login_col = coalesce_empty(fold("login_name")).alias("login_name")
        events_df = filter_accepted_events(source_df, self.site)
        return events_df.select(
            *case_fold_columns("host_name"), login_col, "start_time"
        )

    def run_cycle(self, batch_df: DataFrame, cycle_id: int) -> None:
        self._pieces.merge(
            build_activity_spans(batch_df, _CLIENT_KEY, SESSION_GAP), [cycle_id]
        )

    def result(self) -> DataFrame:
        return merge_spans(self._pieces.read(), _CLIENT_KEY, SESSION_GAP)


def _aggregate_by_access_path(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*ACCESS_PATH_COLUMNS).agg(
        F.min("first_access").alias("first_access"),
        F.max("last_access").alias("last_access"),
        F.sum("total_hits").alias("total_hits"),
        F.max("peak_hourly_hits").alias("peak_hourly_hits"),
    )


def _merge_spans_by_day(spans: DataFrame) -> DataFrame:
    with_day_df = spans.withColumn("day", day_of("session_start"))
    return merge_spans(with_day_df, [*_CLIENT_KEY, "day"], SESSION_GAP).drop("day")
