"""Hourly aggregation of audit rows and incremental merging into the summary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
)

from auditloom.collection.events import AUDIT_WIDTHS, normalize_events
from auditloom.functions.names import (
    fold,
    case_fold_columns,
    keep_left,
    keep_right,
    coalesce_empty,
)
from auditloom.functions.numbers import coalesce_zero
from auditloom.functions.ranges import is_on_days
from auditloom.functions.times import day_of, hour_bucket
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS, SUMMARY_KEY

# Summary columns are narrower than the audit table's. Host names keep their prefix; logins keep
# their suffix, because the user name follows the domain.
SUMMARY_HOST_WIDTH = 30
SUMMARY_LOGIN_WIDTH = 40


def normalize_summary_name(column: str) -> Column:
    """Normalize an access path column for the summary key: truncate, case-fold and fill nulls."""
    name = fold(keep_left(column, AUDIT_WIDTHS.get(column, SUMMARY_HOST_WIDTH)))
    return coalesce_empty(
        keep_right(name, SUMMARY_LOGIN_WIDTH) if column == "login_name" else name
    )


def summary_path_columns() -> list[Column]:
    """Return all access path columns, normalized for the summary key."""
    return [
        normalize_summary_name(column).alias(column) for column in ACCESS_PATH_COLUMNS
    ]


def event_hour() -> Column:
    """Return an event's hourly bucket by event time, regardless of when it arrives."""
    return hour_bucket("start_time").alias("date_hour")


def to_summary_rows(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Convert each accepted event to a summary row with one hit."""
    return events.select(
        *extra_keys, event_hour(), *summary_path_columns(), lit(1).alias("hits")
    )


def sum_hits(rows: DataFrame) -> DataFrame:
    """Sum ``hits``, grouping by all other columns.

    Applied to the union of stored and new rows, this acts as an upsert: matching keys are summed,
    new keys are inserted and the rest are unchanged.
    """
    key_columns = [column for column in rows.columns if column != "hits"]
    return rows.groupBy(*key_columns).agg(F.sum("hits").alias("hits"))


def hourly_rollup(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count accepted events as ``hits`` per summary key.

    Names are truncated before aggregation, so colliding names share a row and no hits are lost.
    """
    return sum_hits(to_summary_rows(events, *extra_keys))


def count_hourly_calls(events: DataFrame) -> DataFrame:
    """Count accepted events as ``calls`` per hour and case-folded path, at audit table widths.

    Unlike in the summary, host and login are not truncated further and nulls are preserved.
    """
    normalized_df = normalize_events(events)
    return normalized_df.groupBy(
        event_hour(), *case_fold_columns(*ACCESS_PATH_COLUMNS)
    ).agg(count("*").alias("calls"))


def distinct_summary_rows(events: DataFrame) -> DataFrame:
    """Reproduce the output of the legacy summary insert, for reconciling old summaries.

    The legacy insert aggregated, then truncated names, then deduplicated, so it lost hits when two
    names collided and had equal counts. :func:`hourly_rollup` avoids this.
    """
    truncated_columns = {
        "host_name": fold(keep_left("host_name", SUMMARY_HOST_WIDTH)),
        "login_name": coalesce_empty(keep_right("login_name", SUMMARY_LOGIN_WIDTH)),
        "application_name": coalesce_empty("application_name"),
    }
    return (
        count_hourly_calls(events)
        .withColumns(truncated_columns)
        .withColumnRenamed("calls", "hits")
        .distinct()
    )


def normalize_summary(summary: DataFrame) -> DataFrame:
    """Case-fold a summary's access path columns. The result may contain duplicate keys."""
    return summary.select("date_hour", *case_fold_columns(*ACCESS_PATH_COLUMNS), "hits")


def build_merge_changelog(summary: DataFrame, events: DataFrame) -> DataFrame:
    """Build the changelog for merging event batches into a summary in ascending order.

    Returns one row per batch and key, marked as an insert or update, with its hits before and
    after. Only summary days that have events are read. Events are pre-aggregated, so the running
    total processes one row per batch and key, even for hot keys.
    """
    event_days = events.select(unix_date(day_of("start_time"))).distinct().collect()
    initial_summary = normalize_summary(
        summary.filter(is_on_days("date_hour", [day for (day,) in event_days]))
    )
    preceding_window = (
        Window.partitionBy(*SUMMARY_KEY)
        .orderBy(asc_nulls_first("batch_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_rollup(events, "batch_id")
        .unionByName(initial_summary, allowMissingColumns=True)
        .withColumn("old_hits", F.sum("hits").over(preceding_window))
        .filter(isnotnull("batch_id"))
        .select(
            "batch_id",
            *SUMMARY_KEY,
            when(isnull("old_hits"), "insert").otherwise("update").alias("change_kind"),
            "old_hits",
            col("hits").alias("added_hits"),
            (coalesce_zero("old_hits") + col("hits")).alias("new_hits"),
        )
    )
