"""Access counts per database and application in one-hour event-time windows."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, localtimestamp, struct, window
from pyspark.sql.streaming import DataStreamWriter

from auditloom.collection.events import filter_accepted_events
from auditloom.collection.rollup import sum_hits, normalize_summary_name
from auditloom.functions.times import as_instant, as_wall_clock
from auditloom.settings import SiteConfig
from auditloom.sources.schemas import SCHEMAS
from auditloom.sources.stored import DatePartitionedTable
from auditloom.streaming.base import AppendJob, MicroBatchJob, Intake

log = logging.getLogger(__name__)

_COUNTS = "counts"
_FUTURE_EVENTS = "future_events"
_NAME_COLUMNS = ("database_name", "application_name")
_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, database_name string, "
    "application_name string, hits bigint"
)


class HourlyCounts(MicroBatchJob):
    """Hourly counts with no watermark: an event updates its window however late it arrives."""

    name = "hourly_counts"

    def __init__(
        self, spark: SparkSession, store_dir: str, site: SiteConfig = SiteConfig()
    ):
        super().__init__(spark, store_dir, site)
        self._counts = DatePartitionedTable(
            spark,
            self.folder,
            self.name,
            _SCHEMA,
            sum_hits,
            time="window_start",
            order=_NAME_COLUMNS,
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        events = filter_accepted_events(source_df, self.site)
        windowed = events.select(window("start_time", "1 hour"), *_names())
        return windowed.select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *_NAME_COLUMNS,
            lit(1).alias("hits"),
        )

    def run_cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.merge(batch_df, [batch_id])

    def result(self) -> DataFrame:
        return self._counts.read()


class WatermarkedHourlyCounts(AppendJob):
    """Append-only hourly counts, for consumers that cannot handle updates.

    A window closes once an event ``lateness`` past its end has been seen. Events that arrive for it
    in a later micro-batch are dropped, which bounds the state to the open windows. Open windows are
    not in the result; they stay in the checkpoint until the watermark passes them.

    An event dated more than a day ahead of the cluster's clock would advance the watermark so far
    that subsequent valid events would be dropped as late. Instead, the full event is quarantined in
    a separate partition, in the same commit as the counts, and each run logs how many there are.
    """

    name = "closed_hour_counts"
    schema = f"{_SCHEMA}, event struct<{SCHEMAS['trace_events']}>, kind string"

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        site: SiteConfig,
        lateness: str = "2 hours",
    ):
        super().__init__(spark, store_dir, site)
        self._lateness = lateness

    def transform(self, source_df: DataFrame) -> DataFrame:
        events = filter_accepted_events(source_df, self.site)
        # Allow a full day because the audited server's time zone is unknown.
        is_plausible = col("start_time") <= localtimestamp() + lit(timedelta(days=1))
        counts = (
            events.filter(is_plausible)
            .select(as_instant("start_time").alias("event_time"), *_names())
            .withWatermark("event_time", self._lateness)
            .groupBy(window("event_time", "1 hour"), *_NAME_COLUMNS)
            .agg(count("*").alias("hits"))
            .select(
                as_wall_clock("window.start").alias("window_start"),
                as_wall_clock("window.end").alias("window_end"),
                *_NAME_COLUMNS,
                "hits",
                lit(_COUNTS).alias("kind"),
            )
        )
        event_struct = struct("*").alias("event")
        kind = lit(_FUTURE_EVENTS).alias("kind")
        future_events = events.filter(~is_plausible).select(event_struct, kind)
        return counts.unionByName(future_events, allowMissingColumns=True)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return super().writer(df).partitionBy("kind")

    def run(self, source_options: Intake) -> DataFrame:
        counts = super().run(source_options)
        if future_count := self.future_events().count():
            log.warning(
                "%d events dated in the future are set aside in %s.",
                future_count,
                self.folder,
            )
        return counts

    def result(self) -> DataFrame:
        return super().result().filter(col("kind") == _COUNTS).drop("event", "kind")

    def future_events(self) -> DataFrame:
        """Return the quarantined future-dated events."""
        return super().result().filter(col("kind") == _FUTURE_EVENTS).select("event.*")


def _names() -> list[Column]:
    return [normalize_summary_name(column).alias(column) for column in _NAME_COLUMNS]
