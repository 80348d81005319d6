"""Audit store: the persisted audit and summary tables and their ingestion cycle."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from auditloom.collection.audit import AuditTable
from auditloom.collection.rollup import event_hour
from auditloom.collection.summary import SummaryTable
from auditloom.functions.numbers import coalesce_zero
from auditloom.functions.times import day_of
from auditloom.settings import SiteConfig

log = logging.getLogger(__name__)


class AuditStore:
    """A data directory containing an audit table and the summary aggregated from it.

    On first use, the summary is seeded from ``opening_dir`` if given; otherwise it starts empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        opening_dir: str | None = None,
        site: SiteConfig = SiteConfig(),
    ):
        self.audit = AuditTable(spark, folder, site)
        self.summary = SummaryTable(spark, folder, opening_dir)

    def collect(self, trace_df: DataFrame) -> int:
        """Run one hourly cycle: import, then summarize. Return the number of rows imported."""
        imported_count = self.audit.append(trace_df)
        self.summarize()
        return imported_count

    def collect_as_next_batch(self, trace_df: DataFrame) -> int:
        """Ingest an entire trace under the store's next batch ID. Batch IDs start at 1."""
        batch_id = max(self.audit.batches(), default=0) + 1
        return self.collect(trace_df.withColumn("batch_id", lit(batch_id).cast("long")))

    def summarize(self) -> None:
        """Merge all pending batches into the summary, including any left by an interrupted run."""
        pending_batch_ids = self.audit.batches() - self.summary.recover()
        self.summary.add(self.audit.read_batches(pending_batch_ids), pending_batch_ids)
        log.info("%d batches summarized.", len(pending_batch_ids))

    def expire(self, cutoff: datetime) -> int:
        """Delete summarized audit rows older than ``cutoff`` and return the number deleted."""
        return self.audit.expire(cutoff, self.summary.journal.read().done)

    def reset(self) -> None:
        """Truncate both tables so that batch IDs and event IDs restart at 1."""
        # Truncate the summary first so the next run can rebuild it if the reset is interrupted.
        self.summary.truncate()
        self.audit.truncate()

    def daily_balance(self, initial_summary_df: DataFrame) -> DataFrame:
        """Return daily audit row counts (including expired rows), initial hits and current hits.

        To reconcile, current hits must equal audit rows plus initial hits.
        """
        return _per_day(
            ("audit_rows", self.audit.read(), "event_date", lit(1)),
            (
                "audit_rows",
                self.audit.expired.read(),
                "event_date",
                col("expired_rows"),
            ),
            ("earlier_hits", initial_summary_df, "date_hour", col("hits")),
            ("summary_hits", self.summary.read(), "date_hour", col("hits")),
        )

    def daily_retention(self) -> DataFrame:
        """Return daily counts of expired audit rows, retained audit rows and summary hits."""
        return _per_day(
            (
                "expired_rows",
                self.audit.expired.read(),
                "event_date",
                col("expired_rows"),
            ),
            ("kept_rows", self.audit.read(), "event_date", lit(1)),
            ("summary_hits", self.summary.read(), "date_hour", col("hits")),
        )

    def batch_hours(self, is_legitimate: Column) -> DataFrame:
        """Return the row count and ID range per batch and hour, with the hour's legitimate hits."""
        hourly = self.audit.read().groupBy("batch_id", event_hour())
        id_bounds = F.min("id").alias("first_id"), F.max("id").alias("last_id")
        hourly = hourly.agg(count("*").alias("audit_rows"), *id_bounds)
        usage_by_hour = self.summary.read().filter(is_legitimate).groupBy("date_hour")
        joined_df = hourly.join(
            usage_by_hour.agg(F.sum("hits").alias("hits")), "date_hour", "left"
        )
        return joined_df.select(
            *hourly.columns, coalesce_zero("hits").alias("legit_hits")
        )


def _per_day(*metrics: tuple[str, DataFrame, str, Column]) -> DataFrame:
    """Sum metrics by day. Each is a tuple of (name, DataFrame, time column, value expression)."""
    metric_dfs = (
        df.select(day_of(time_col).alias("event_date"), value.alias(name))
        for name, df, time_col, value in metrics
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = [coalesce_zero(F.sum(name)).alias(name) for name in union_df.columns[1:]]
    return union_df.groupBy("event_date").agg(*totals)
