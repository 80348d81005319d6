"""Filtering and normalization of trace events for the audit table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from auditloom.functions.names import is_one_of, keep_left
from auditloom.settings import SiteConfig

# Lower ids belong to the server's system databases.
FIRST_USER_DATABASE_ID = 5
# Maximum characters stored per text column in the audit table. Host names are not truncated.
AUDIT_WIDTHS = {
    "application_name": 100,
    "login_name": 255,
    "database_name": 50,
    "text_data": 1000,
}


def in_user_database() -> Column:
    """Return whether an event belongs to a user database, or null if its database id is null."""
    return col("database_id") >= FIRST_USER_DATABASE_ID


def is_tracer(site: SiteConfig = SiteConfig()) -> Column:
    """Return whether an event was generated by the tracer itself."""
    return is_one_of("application_name", [site.tracer])


def is_complete() -> Column:
    """Return whether an event has a non-null host name, database name and start time."""
    return isnotnull("host_name") & isnotnull("database_name") & isnotnull("start_time")


def is_accepted(site: SiteConfig = SiteConfig()) -> Column:
    """Return whether an event is complete, in a user database and not generated by the tracer."""
    return in_user_database() & is_complete() & ~is_tracer(site)


def filter_accepted_events(
    trace: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return the accepted events without modifying or deduplicating them."""
    return trace.filter(is_accepted(site))


def normalize_events(events: DataFrame) -> DataFrame:
    """Truncate names and statement text to the audit table's column widths, preserving case."""
    return events.withColumns(
        {name: keep_left(name, width) for name, width in AUDIT_WIDTHS.items()}
    )


def to_audit_rows(trace: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Filter and normalize a trace into audit rows."""
    return normalize_events(filter_accepted_events(trace, site))


def normalize_statement(column: str = "text_data") -> Column:
    """Truncate statement text to the audit table's column width."""
    return keep_left(column, AUDIT_WIDTHS["text_data"])


def latest_batch_id(trace: DataFrame) -> int:
    """Return the highest batch id, even if it has no accepted events, or 0 for an empty trace."""
    return trace.agg(F.max("batch_id")).first()[0] or 0


def select_batch(trace: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Return one batch, by default the latest. Filters on a literal to allow predicate pushdown."""
    target_id = latest_batch_id(trace) if batch_id is None else batch_id
    return trace.filter(col("batch_id") == target_id)


def split_latest_batch(trace: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a trace into its earlier batches and its latest batch."""
    latest_id = latest_batch_id(trace)
    return trace.filter(col("batch_id") < latest_id), select_batch(trace, latest_id)
