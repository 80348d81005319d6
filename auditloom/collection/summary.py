"""Summary table: hit counts per hour and normalized access path."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from auditloom.collection.rollup import normalize_summary, to_summary_rows, sum_hits
from auditloom.sources import files
from auditloom.sources.schemas import SCHEMAS
from auditloom.sources.stored import DatePartitionedTable
from auditloom.sources.tables import Tables, get_table_path

SUMMARY_TABLE = "stored_summary"


class SummaryTable(DatePartitionedTable):
    """Hourly hit counts, seeded on first use from ``opening_dir`` if given, otherwise empty."""

    def __init__(
        self, spark: SparkSession, folder: str, opening_dir: str | None = None
    ):
        super().__init__(
            spark,
            folder,
            SUMMARY_TABLE,
            SCHEMAS[SUMMARY_TABLE],
            sum_hits,
            time="date_hour",
            order=("database_name", "date_hour"),
        )
        self._opening_dir = opening_dir
        if self._takes_over():
            files.validate_no_overlap(
                spark, get_table_path(opening_dir, SUMMARY_TABLE), self.path
            )

    def add(self, events_df: DataFrame, batch_ids: Collection[int]) -> None:
        """Idempotently merge the accepted events of the given batches into the summary."""
        self.merge(to_summary_rows(events_df), batch_ids)

    def read(self) -> DataFrame:
        """Return all rows, reading from the initial summary until the first merge persists it."""
        return sum_hits(self._opening()) if self._takes_over() else super().read()

    def _create(self, df: DataFrame) -> None:
        super()._create(self._opening().unionByName(df) if self._takes_over() else df)

    def _takes_over(self) -> bool:
        return self._opening_dir is not None and self.journal.is_empty()

    def _opening(self) -> DataFrame:
        return normalize_summary(Tables(self._spark, self._opening_dir)[SUMMARY_TABLE])
