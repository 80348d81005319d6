"""A table that tracks the last access time of each access path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from auditloom.collection.rollup import normalize_summary, to_summary_rows
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS, ACCESS_PATH_SCHEMA
from auditloom.sources.stored import MergeOnReadTable


class LastAccessRegister(MergeOnReadTable):
    """One row per access path, with the ids of the upserts that inserted and last updated it."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{ACCESS_PATH_SCHEMA}, last_access timestamp_ntz, entered_by int, moved_by int"
        super().__init__(spark, folder, "last_access", schema, _latest_per_path)

    def start_from(self, summary: DataFrame) -> None:
        """Seed the table on first use with each path in the summary and its latest hour."""
        self.merge(_build_entries(normalize_summary(summary), upsert=0), batch_ids=())

    def upsert(self, events: DataFrame) -> None:
        """Insert new paths and update existing ones. Late or duplicate events have no effect."""
        upsert_id = max(self.recover(), default=0) + 1
        self.merge(_build_entries(to_summary_rows(events), upsert_id), [upsert_id])

    def read(self) -> DataFrame:
        """Return each path with its ``outcome`` in the last upsert: inserted, updated or kept."""
        last_upsert_id = max(self.journal.read().done, default=None)
        outcome = (
            when(col("entered_by") == last_upsert_id, "inserted")
            .when(col("moved_by") == last_upsert_id, "updated")
            .otherwise("kept")
        )
        return (
            super()
            .read()
            .select(*ACCESS_PATH_COLUMNS, "last_access", outcome.alias("outcome"))
        )


def _build_entries(hourly_df: DataFrame, upsert: int) -> DataFrame:
    entries = hourly_df.select(
        *ACCESS_PATH_COLUMNS, col("date_hour").alias("last_access")
    )
    return entries.withColumns({"entered_by": lit(upsert), "moved_by": lit(upsert)})


def _latest_per_path(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*ACCESS_PATH_COLUMNS).agg(
        F.max("last_access").alias("last_access"),
        F.min("entered_by").alias("entered_by"),
        max_by("moved_by", struct("last_access", -col("moved_by"))).alias("moved_by"),
    )
