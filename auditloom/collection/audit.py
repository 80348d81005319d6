"""The audit table: one row per accepted event, with a sequential id."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnotnull, lit, xxhash64

from auditloom.collection.events import (
    filter_accepted_events,
    is_accepted,
    normalize_events,
)
from auditloom.functions.ranges import is_among
from auditloom.functions.times import day_of, timestamp_ntz_literal
from auditloom.operators.ordering import GlobalOrder
from auditloom.session import one_file_per_task
from auditloom.settings import SiteConfig
from auditloom.sources import exports, files
from auditloom.sources.journal import Progress
from auditloom.sources.partitions import partition_by_number
from auditloom.sources.stored import StoredTable
from auditloom.sources.tables import Tables, replace_table, store_table, get_table_path

log = logging.getLogger(__name__)

AUDIT_TABLE = "audit_events"
EXPIRED_TABLE = "expired_events"
LATEST_EVENTS_TABLE = "latest_events"

# Event columns stored in the audit table, excluding the event and batch ids.
EVENT_SCHEMA = (
    "host_name string, application_name string, login_name string, start_time timestamp_ntz, "
    "database_name string, database_id bigint, text_data string"
)
EVENT_COLUMNS = tuple(field.split()[0] for field in EVENT_SCHEMA.split(","))

# A backfill is imported in groups of whole batches totaling up to this many raw rows. This bounds
# the size of each sort and the work repeated after an interruption.
RUN_ROWS = 2_000_000_000
# Approximate maximum events per id-assignment task, and so per output file. A task buffers its rows
# twice (sort and window), and the names and statement can total about 1,400 characters per row.
TASK_ROWS = 250_000
# The journal keeps checksums for this many recent batches, plus any still present in the input.
_MAX_TRACKED_BATCHES = 1000


class AuditTable(StoredTable):
    """Audit events stored as one partition per import, keyed by the import's first id.

    An import is a single batch in hourly collection, or a group of batches in a backfill.
    """

    def __init__(
        self, spark: SparkSession, folder: str, site: SiteConfig = SiteConfig()
    ):
        schema = f"id bigint, batch_id bigint, {EVENT_SCHEMA}, event_date date"
        super().__init__(
            spark, folder, AUDIT_TABLE, schema, partition_by_number("first_id")
        )
        self._site = site
        expired_schema = "event_date date, expired_rows bigint"
        self.expired = StoredTable(
            spark, folder, EXPIRED_TABLE, expired_schema, partition_by_number("expiry")
        )

    def batches(self) -> frozenset[int]:
        """Return the ids of fully imported batches."""
        return self.journal.read().done

    def read_batches(self, batch_ids: frozenset[int]) -> DataFrame:
        """Read the given batches, using the journal to prune older partitions."""
        batch_filter = is_among("batch_id", batch_ids)
        first_ids = set()
        for progress in self.journal.newest_first():
            first_ids.add(progress.last_id + 1)
            if not progress.done & batch_ids:
                return self.read_partitions(first_ids).filter(batch_filter)
        return self.read().filter(batch_filter)

    def append(self, trace: DataFrame) -> int:
        """Import the trace's new batches and return the number of rows added.

        Each batch is imported only once, so it must be complete in the trace. A batch redelivered
        with different rows logs a warning on every run that sees it. Ids continue from the last
        import without gaps. An interrupted batch group is reprocessed on the next run.
        """
        progress, imported_count = self.recover(), 0
        # Safe to collect: one row per hourly batch stays small even for a multi-year backfill.
        batch_stats = (
            trace.groupBy("batch_id").agg(count("*"), _batch_checksum()).collect()
        )
        batch_sizes = {
            batch: size for batch, size, _ in batch_stats if batch not in progress.done
        }
        checksums = {batch: checksum for batch, _, checksum in batch_stats}
        redelivered = progress.done.intersection(checksums)
        if changed := sorted(
            b for b in redelivered if checksums[b] != progress.checksums.get(b)
        ):
            log.warning(
                "Batches %s were imported with other rows; these are not added.",
                changed,
            )

        for group in _group_batches(batch_sizes):
            row_count = self._write(
                trace.filter(is_among("batch_id", group)),
                sum(map(batch_sizes.get, group)),
            )
            done = progress.done.union(group)
            last_id = progress.last_id + row_count
            tracked_ids = {*sorted(done)[-_MAX_TRACKED_BATCHES:], *checksums}
            tracked_checksums = {
                **progress.checksums,
                **{batch: checksums[batch] for batch in group},
            }
            tracked_checksums = {
                batch: checksum
                for batch, checksum in tracked_checksums.items()
                if batch in tracked_ids
            }
            progress = replace(
                progress, done=done, last_id=last_id, checksums=tracked_checksums
            )
            self.journal.write(progress)
            imported_count += row_count
        log.info(
            "%d rows imported from %d new batches.", imported_count, len(batch_sizes)
        )
        return imported_count

    def append_files(
        self, folder: str, file_format: str = "parquet", crlf: bool = False
    ) -> int:
        """Import a folder's new trace files as the next batch and return the number of rows added.

        Files need no batch id but must be delivered atomically. One journal entry commits both the
        files and their batch, so each file is imported exactly once even if a run fails. A path is
        tracked as long as its file stays in the folder. If there are no new rows, this is a no-op
        and no batch id is allocated.
        """
        progress = self.recover()
        imported_count = 0
        prefix = files.canonicalize_path(self._spark, folder)
        source_files = exports.list_exports(self._spark, prefix, file_format)
        if new_files := sorted(source_files - progress.files):
            trace = exports.read_raw_trace(self._spark, new_files, file_format, crlf)
            if raw_count := trace.count():
                batch_id = max(progress.done, default=0) + 1
                batch_df = trace.withColumn("batch_id", lit(batch_id).cast("long"))
                imported_count = self._write(batch_df, raw_count)
                processed_files = source_files | {
                    path for path in progress.files if not path.startswith(prefix)
                }
                done = progress.done | {batch_id}
                last_id = progress.last_id + imported_count
                self.journal.write(
                    replace(progress, done=done, last_id=last_id, files=processed_files)
                )
        log.info("%d rows imported from %d new files.", imported_count, len(new_files))
        return imported_count

    def expire(self, cutoff: datetime, batch_ids: frozenset[int]) -> int:
        """Delete the given batches' rows that started before ``cutoff`` and return their count.

        Only affected partitions are rewritten, via staging. Batch and event ids stay in the
        journal, so expired rows are never reimported. The ``expired`` table keeps daily counts.
        Rows are staged and published file by file, so each task sorts at most one file.
        """
        progress = self.recover()
        stored_df = self._read_with_partition([self.path])
        is_expired = is_among("batch_id", batch_ids) & (
            col("start_time") < timestamp_ntz_literal(cutoff)
        )
        expired_counts = dict(
            stored_df.filter(is_expired).groupBy("first_id").count().collect()
        )
        if expired_counts:
            affected_df = stored_df.filter(is_among("first_id", expired_counts))
            daily_counts = affected_df.filter(is_expired).groupBy("event_date")
            daily_counts = daily_counts.agg(count("*").alias("expired_rows"))
            retained_df = affected_df.filter(~is_expired)
            with one_file_per_task(self._spark):
                self._stage(
                    retained_df.unionByName(daily_counts, allowMissingColumns=True)
                )
            self.expired.journal.write(
                Progress(last_id=self.expired.journal.read().last_id + 1)
            )
            self.journal.write(replace(progress, staged=frozenset(expired_counts)))
            self.recover()
        log.info("%d rows expired.", sum(expired_counts.values()))
        return sum(expired_counts.values())

    def recover(self) -> Progress:
        """Complete any staged expiry and return the table's current progress."""
        progress = self.journal.read()
        if not progress.staged:
            return progress
        template_df = self._no_stored_rows.withColumn(
            "expired_rows", lit(None).cast("long")
        )
        staged_df = self._staged(template_df)
        is_count_row = isnotnull("expired_rows")
        retained_df = (
            staged_df.filter(~is_count_row)
            .drop("expired_rows")
            .sortWithinPartitions("first_id", "id")
        )
        with one_file_per_task(self._spark):
            replace_table(
                retained_df,
                self._folder,
                self._name,
                ["first_id"],
                keep_other_partitions=True,
            )
        nonempty_partitions = {
            first_id
            for (first_id,) in retained_df.select("first_id").distinct().collect()
        }
        for first_id in progress.staged - nonempty_partitions:
            self.replace_partition(first_id, self._no_rows)
        self.expired.replace_partition(
            self.expired.journal.read().last_id, staged_df.filter(is_count_row)
        )
        progress = replace(progress, staged=frozenset())
        self.journal.write(progress)
        return progress

    def truncate(self) -> None:
        if files.exists(self._spark, self.expired.path):
            self.expired.truncate()
        super().truncate()

    def _write(self, trace: DataFrame, raw_count: int) -> int:
        """Write a trace as the next partition, uncommitted until recorded in the journal."""
        first_id = self.journal.read().last_id + 1
        audit_df, imported_count = assign_event_ids(
            trace, first_id, raw_count, self._site
        )
        self.replace_partition(
            first_id, audit_df.withColumn("event_date", day_of("start_time"))
        )
        return imported_count


def assign_event_ids(
    trace: DataFrame,
    first_id: int = 1,
    trace_rows: int | None = None,
    site: SiteConfig = SiteConfig(),
) -> tuple[DataFrame, int]:
    """Return the trace's audit rows, ordered by a new sequential ``id``, and their count.

    Ids increase without gaps by batch, start time and source sequence number. The work stays
    distributed even when the data is skewed toward one batch, timestamp or duplicated event.
    """
    flagged_df = trace.withColumns(
        {"_place": _source_row_position(trace), "_accepted": is_accepted(site)}
    )
    order = GlobalOrder(
        normalize_events(flagged_df),
        ["batch_id", "start_time", "source_seq", "_place"],
        where=col("_accepted"),
        frame_rows=trace_rows,
        range_rows=TASK_ROWS,
    )
    audit_df = order.rows.select(order.row_number(first_id).alias("id"), *trace.columns)
    return audit_df, order.count()


def replace_latest_events(trace: DataFrame, folder: str, site: SiteConfig) -> DataFrame:
    """Import in legacy mode: overwrite the table and drop the statement text."""
    audit_df, imported_count = assign_event_ids(trace, site=site)
    output_df = audit_df.select("id", *EVENT_COLUMNS).drop("text_data")
    stored_df = store_table(output_df, folder, LATEST_EVENTS_TABLE)
    log.info("%d rows imported in place of the earlier ones.", imported_count)
    return stored_df


def read_retained_events(tables: Tables) -> DataFrame:
    """Read the audit table if it exists, falling back to the trace's accepted events."""
    if AUDIT_TABLE in tables:
        reader = tables.spark.read.schema(EVENT_SCHEMA)
        return reader.parquet(get_table_path(tables.folder, AUDIT_TABLE))
    return filter_accepted_events(tables["trace_events"], tables.site)


def _batch_checksum() -> Column:
    """Return a checksum of a batch's events that is independent of row order and file layout."""
    return xxhash64(count("*"), bit_xor(xxhash64("source_seq")))


def _group_batches(batch_sizes: Mapping[int, int]) -> list[list[int]]:
    """Group batch ids in ascending order, with up to ``RUN_ROWS`` rows per group.

    A batch that exceeds the limit gets its own group.
    """
    groups, remaining_capacity = [], 0
    for batch_id, row_count in sorted(batch_sizes.items()):
        if row_count > remaining_capacity:
            groups.append([])
            remaining_capacity = RUN_ROWS
        groups[-1].append(batch_id)
        remaining_capacity -= row_count
    return groups


def _source_row_position(df: DataFrame) -> Column:
    """Return a deterministic tiebreaker for duplicate rows.

    Uses the Parquet row index if available, otherwise a hash of the file name. Rows without file
    metadata get 0.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return lit(0)
    has_row_index = "row_index" in df.select(metadata).schema[0].dataType.names
    return metadata["row_index"] if has_row_index else F.hash(metadata["file_name"])
