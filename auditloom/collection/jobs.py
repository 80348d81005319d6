"""Collection jobs.

Jobs read their input tables from ``data_dir``. Stateful jobs persist tables in ``store_dir``: pass
the same folder on every run to resume from the previous one, or omit it to create a new store in
the session's checkpoint folder.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from auditloom import defaults
from auditloom.collection import constraints, events, quality, rollup
from auditloom.collection.audit import AuditTable, replace_latest_events
from auditloom.collection.register import LastAccessRegister
from auditloom.collection.store import AuditStore
from auditloom.reports.filters import is_legitimate
from auditloom.settings import TRACE_PATH, SiteConfig
from auditloom.sources.exports import read_export
from auditloom.sources.scratch import new_folder
from auditloom.sources.tables import Tables, create_literal_df, get_table_path


@dataclass(frozen=True)
class TraceFiles:
    """Location and format of the trace files that a job imports."""

    # Folder containing the trace files. Defaults to the trace table in the job's data folder.
    trace_dir: str | None = None
    # File format and, for CSV, whether line endings are CRLF.
    file_format: str = "parquet"
    crlf: bool = False

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the files using the declared trace schema."""
        path = self.trace_dir or get_table_path(data_dir, "trace_events")
        return read_export(
            spark.read, "trace_events", path, self.file_format, self.crlf
        )


_DEFAULT_TRACE_FILES = TraceFiles()


def hourly_collection_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    trace: TraceFiles = _DEFAULT_TRACE_FILES,
    store_dir: str | None = None,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Import new trace batches and merge their counts into the stored hourly summary.

    Returns the stored summary. Previously collected batches leave both tables unchanged.
    """
    store = _open_store(spark, data_dir, store_dir, site)
    store.collect(trace.read(spark, data_dir))
    return store.summary.read()


def site_collection_cycle(
    spark: SparkSession,
    store_dir: str,
    *,
    file_format: str = "parquet",
    crlf: bool = False,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Ingest new files from the store's trace folder as the next batch and report the row count.

    The folder is configured by ``Transaction_Audit_path`` in the store's settings table. The files
    have no batch id, and each is imported exactly once.
    """
    trace_dir = Tables(spark, store_dir).settings().value(TRACE_PATH)
    if not trace_dir:
        raise LookupError(f"The settings in {store_dir} do not name the {TRACE_PATH}.")
    store = AuditStore(spark, store_dir, site=site)
    imported_count = store.audit.append_files(trace_dir, file_format, crlf)
    if store.audit.batches():
        store.summarize()
    result_rows = [(max(store.audit.batches(), default=0), imported_count)]
    return create_literal_df(
        spark, result_rows, "last_batch_id bigint, imported_rows bigint"
    )


def collected_batches(
    spark: SparkSession, store_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """List a store's batches by hour, with their ids and each hour's legitimate hits."""
    settings = Tables(spark, store_dir, site).settings()
    return AuditStore(spark, store_dir).batch_hours(is_legitimate(settings))


def import_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    trace: TraceFiles = _DEFAULT_TRACE_FILES,
    store_dir: str | None = None,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Filter and normalize new trace batches, assign event ids and append to the audit table."""
    audit = AuditTable(spark, store_dir or new_folder(spark, "store"), site)
    audit.append(trace.read(spark, data_dir))
    return audit.read()


def import_trace_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Import in legacy mode, where each import overwrites the table and drops the statement text.

    Imports the backlog and then the latest batch, and returns the resulting table.
    """
    store_dir = store_dir or new_folder(spark, "store")
    backlog, latest_batch = events.split_latest_batch(
        Tables(spark, data_dir)["trace_events"]
    )
    replace_latest_events(backlog, store_dir, site)
    return replace_latest_events(latest_batch, store_dir, site)


def summarize_latest_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Merge only the latest trace batch into the stored summary, and return the summary."""
    trace = Tables(spark, data_dir)["trace_events"]
    batch_id = events.latest_batch_id(trace)
    summary = _open_store(spark, data_dir, store_dir, site).summary
    summary.add(
        events.filter_accepted_events(events.select_batch(trace, batch_id), site),
        [batch_id],
    )
    return summary.read()


def balance_store(spark: SparkSession, data_dir: str, *, store_dir: str) -> DataFrame:
    """Reconcile a store's summary against its initial hits plus its audit rows, per day."""
    return AuditStore(spark, store_dir).daily_balance(
        Tables(spark, data_dir)["stored_summary"]
    )


def resume_collection(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Rehearse a stop between import and summary, and balance the recovered tables day by day.

    Works on a store of its own. Each restart opens it anew and knows only what is stored.
    """
    trace = Tables(spark, data_dir)["trace_events"]
    store_dir = new_folder(spark, "store")
    backlog, latest_batch = events.split_latest_batch(trace)
    interrupted_store = _open_store(spark, data_dir, store_dir, site)
    interrupted_store.collect(backlog)
    interrupted_store.audit.append(latest_batch)

    # The first restart completes the unfinished batch; the second is a no-op.
    for _ in range(2):
        hourly_collection_cycle(spark, data_dir, store_dir=store_dir, site=site)
    return balance_store(spark, data_dir, store_dir=store_dir)


def expire_store(spark: SparkSession, store_dir: str, *, cutoff: datetime) -> DataFrame:
    """Delete summarized audit rows older than the cutoff and return daily retention counts.

    Expired rows still count in the summary and are never reimported. Retained rows keep their ids.
    """
    store = AuditStore(spark, store_dir)
    store.expire(cutoff)
    return store.daily_retention()


def expire_audit_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.AUDIT_CUTOFF,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Simulate an expiry while the latest batch is unsummarized, then reprocess the same trace.

    Uses a scratch store. Returns daily counts of expired rows, retained rows and hits.
    """
    trace = Tables(spark, data_dir)["trace_events"]
    store = _open_store(spark, data_dir, None, site)
    backlog, latest_batch = events.split_latest_batch(trace)
    store.collect(backlog)
    store.audit.append(latest_batch)
    store.expire(cutoff)
    store.collect(trace)
    return store.daily_retention()


def reset_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Truncate a store's audit and summary tables so that ids restart at 1."""
    store = AuditStore(spark, store_dir)
    if store.audit.journal.is_empty():
        raise FileNotFoundError(
            f"Nothing has been imported into {store_dir}; it is left as it is."
        )
    store.reset()
    return store.summary.read()


def reset_collection(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Simulate a reset: ingest the backlog, truncate the store, then ingest the latest batch.

    Uses a scratch store. Returns the new summary with ``last_batch_id``, the highest batch id in
    the audit table, which shows that the id sequence has restarted.
    """
    backlog, latest_batch = events.split_latest_batch(
        Tables(spark, data_dir)["trace_events"]
    )
    store = _open_store(spark, data_dir, None, site)
    store.collect(backlog)
    store.reset()
    store.collect_as_next_batch(latest_batch)
    last_batch_id = events.latest_batch_id(store.audit.read())
    return store.summary.read().withColumn(
        "last_batch_id", lit(last_batch_id).cast("long")
    )


def upsert_last_access(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Upsert each access path's last access time from the trace, and return the updated table."""
    tables = Tables(spark, data_dir)
    register = LastAccessRegister(spark, store_dir or new_folder(spark, "store"))
    register.start_from(tables["stored_summary"])
    register.upsert(events.filter_accepted_events(tables["trace_events"], site))
    return register.read()


def hourly_rollup(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Rebuild the hourly access counts from the full trace in one pass, e.g. for a backfill."""
    accepted_df = events.filter_accepted_events(
        Tables(spark, data_dir)["trace_events"], site
    )
    return rollup.hourly_rollup(accepted_df)


def distinct_summary_rows(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Reproduce the legacy summary insert, to reconcile summaries that were built with it."""
    accepted_df = events.filter_accepted_events(
        Tables(spark, data_dir)["trace_events"], site
    )
    return rollup.distinct_summary_rows(accepted_df)


def summary_merge_changes(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """List the summary keys that each batch inserts or updates, with hits before and after."""
    tables = Tables(spark, data_dir)
    accepted_df = events.filter_accepted_events(tables["trace_events"], site)
    return rollup.build_merge_changelog(tables["stored_summary"], accepted_df)


def import_counts(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Count each batch's imported rows, and its dropped rows by reason."""
    return quality.import_counts(Tables(spark, data_dir)["trace_events"], site)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows that violate the stored tables' key, not-null and width constraints."""
    tables = Tables(spark, data_dir)
    trace = tables["trace_events"]
    summary = tables["stored_summary"]
    trace_violations = constraints.count_violations(
        trace, constraints.TRACE_CONSTRAINTS
    )
    summary_violations = constraints.count_violations(
        summary, constraints.SUMMARY_CONSTRAINTS
    )
    return trace_violations.unionByName(summary_violations)


def summary_key_collisions(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Find distinct names that collide in the summary after truncation or null replacement."""
    accepted_df = events.filter_accepted_events(
        Tables(spark, data_dir)["trace_events"], site
    )
    return quality.summary_key_collisions(accepted_df)


def late_arrivals(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Count late-arriving events per batch and report the lookback that the merge requires."""
    accepted_df = events.filter_accepted_events(
        Tables(spark, data_dir)["trace_events"], site
    )
    return quality.late_arrivals(accepted_df)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours with no recorded activity."""
    return quality.collection_gaps(Tables(spark, data_dir)["stored_summary"])


def _open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, site: SiteConfig
) -> AuditStore:
    """Open a store whose summary is seeded from the one in ``data_dir`` on first use."""
    return AuditStore(spark, store_dir or new_folder(spark, "store"), data_dir, site)
