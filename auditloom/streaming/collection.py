"""Streaming jobs for trace ingestion and the hourly summary."""

from pyspark.sql import DataFrame, SparkSession

from auditloom.collection.audit import AUDIT_TABLE, EVENT_COLUMNS, EVENT_SCHEMA
from auditloom.collection.events import to_audit_rows
from auditloom.collection.summary import SummaryTable
from auditloom.settings import SiteConfig
from auditloom.sources.partitions import partition_by_number
from auditloom.sources.stored import StoredTable
from auditloom.streaming.base import MicroBatchJob


class Ingest(MicroBatchJob):
    """Appends accepted events from incoming trace files to an audit table, exactly once.

    Each micro-batch overwrites its own partition, so retries are idempotent. No shuffle is needed.
    """

    name = "ingest"

    def __init__(
        self, spark: SparkSession, store_dir: str, site: SiteConfig = SiteConfig()
    ):
        super().__init__(spark, store_dir, site)
        schema = f"source_seq bigint, batch_id bigint, cycle_id bigint, {EVENT_SCHEMA}"
        self.audit = StoredTable(
            spark, self.folder, AUDIT_TABLE, schema, partition_by_number("cycle_id")
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return to_audit_rows(source_df, self.site).select(
            "source_seq", "batch_id", *EVENT_COLUMNS
        )

    def run_cycle(self, batch_df: DataFrame, cycle_id: int) -> None:
        self.audit.replace_partition(cycle_id, batch_df)

    def result(self) -> DataFrame:
        return self.audit.read()


class RunningSummary(Ingest):
    """Extends :class:`Ingest` to add each micro-batch's counts to the stored hourly summary."""

    name = "summary"

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        site: SiteConfig,
        opening_dir: str | None,
    ):
        super().__init__(spark, store_dir, site)
        self.summary = SummaryTable(spark, self.folder, opening_dir)

    def run_cycle(self, batch_df: DataFrame, cycle_id: int) -> None:
        super().run_cycle(batch_df, cycle_id)
        self.summary.add(self.audit.read_partitions([cycle_id]), [cycle_id])

    def result(self) -> DataFrame:
        return self.summary.read()
