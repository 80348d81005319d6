"""Base classes for streaming jobs, covering the file source, trigger and checkpoint."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from auditloom.settings import SiteConfig
from auditloom.sources import files
from auditloom.sources.exports import read_export
from auditloom.sources.tables import get_table_path


@dataclass(frozen=True)
class Intake:
    """File source and trigger options for a streaming job."""

    # Directory to monitor. Defaults to the input table in the job's data directory.
    source_dir: str | None = None
    # Source file format, and whether CSV files use CRLF line endings.
    file_format: str = "parquet"
    crlf: bool = False
    # Trigger interval, such as "1 hour". If unset, process all available files and stop.
    every: str | None = None
    # Maximum number of files per micro-batch. The rest are deferred to later micro-batches.
    files_per_cycle: int | None = None
    # Archive directory for processed files. If unset, they are left in place.
    archive_dir: str | None = None


class StreamJob(ABC):
    """Base class for a streaming query and its output tables.

    The checkpoint and tables share the directory ``<store_dir>/<name>``, because the tables' cycle
    IDs derive from the checkpoint's batch IDs. Restarting with that directory resumes the stream.
    """

    name: ClassVar[str]
    source_table: ClassVar[str] = "trace_events"

    def __init__(
        self, spark: SparkSession, store_dir: str, site: SiteConfig = SiteConfig()
    ):
        self.spark = spark
        self.site = site
        self.folder = files.join(store_dir, self.name)

    def start(self, options: Intake) -> StreamingQuery:
        """Start consuming ``options.source_dir`` in the background."""
        trigger = (
            {"processingTime": options.every}
            if options.every
            else {"availableNow": True}
        )
        writer = self.writer(self.transform(self._arrivals(options))).trigger(**trigger)
        return writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        ).start()

    def run(self, options: Intake) -> DataFrame:
        """Run the stream until it finishes or is stopped, and return its result."""
        self.start(options).awaitTermination()
        return self.result()

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming query. Only its filters and projections are pushed into the scan."""

    @abstractmethod
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _arrivals(self, options: Intake) -> DataFrame:
        # Include late-arriving files: by default Spark skips any a week older than the newest.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if options.files_per_cycle:
            reader = reader.option("maxFilesPerTrigger", options.files_per_cycle)
        if options.archive_dir:
            reader = reader.options(
                cleanSource="archive", sourceArchiveDir=options.archive_dir
            )
        path = options.source_dir
        if files.is_file(self.spark, path):
            # The file source accepts a single file only as a glob pattern.
            parent_dir, separator, filename = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{filename}}}"
        return read_export(
            reader, self.source_table, path, options.file_format, options.crlf
        )


class AppendJob(StreamJob):
    """An append-only streaming job that uses Spark's file sink for exactly-once output."""

    schema: ClassVar[str]

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", get_table_path(self.folder, self.name)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            get_table_path(self.folder, self.name)
        )


class MicroBatchJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables.

    All state is kept in those tables. Unlike a streaming aggregation, it therefore needs no
    watermark to bound memory use, and it handles arbitrarily late events correctly.
    """

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.run_cycle(batch_df, batch_id + 1)
        )

    @abstractmethod
    def run_cycle(self, batch_df: DataFrame, cycle_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays failed batches."""
