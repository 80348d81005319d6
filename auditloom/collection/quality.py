"""Data quality checks for collection: dropped rows, key collisions, late arrivals and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from auditloom.collection.events import in_user_database, is_complete, is_tracer
from auditloom.collection.rollup import normalize_summary_name
from auditloom.functions.names import fold
from auditloom.functions.times import to_epoch_hour, from_epoch_hour
from auditloom.operators.ordering import GlobalOrder
from auditloom.settings import SiteConfig
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS
from auditloom.sources.scratch import materialize


def import_counts(trace: DataFrame, site: SiteConfig) -> DataFrame:
    """Count each batch's raw rows by outcome: imported, or the first matching drop reason."""
    outcomes = ("system_rows", "tracer_rows", "incomplete_rows", "imported_rows")
    outcome_code = (
        when(~coalesce(in_user_database(), lit(False)), outcomes.index("system_rows"))
        .when(is_tracer(site), outcomes.index("tracer_rows"))
        .when(~is_complete(), outcomes.index("incomplete_rows"))
        .otherwise(outcomes.index("imported_rows"))
    )
    # Rows with the same source_seq are duplicates and have the same outcome. Pre-aggregating by
    # source_seq distributes a large batch across all tasks.
    events = trace.groupBy("batch_id", "source_seq").agg(
        count("*").alias("copies"), F.min(outcome_code).alias("fate")
    )
    return events.groupBy("batch_id").agg(
        F.sum("copies").alias("raw_rows"),
        *(
            _sum_if(col("fate") == code, "copies").alias(name)
            for code, name in enumerate(outcomes)
        ),
        (F.sum("copies") - count("*")).alias("repeated_rows"),
    )


def summary_key_collisions(events: DataFrame) -> DataFrame:
    """Find summary names shared by distinct source names after truncation or null replacement."""
    path_counts = events.groupBy(*ACCESS_PATH_COLUMNS).agg(
        count("*").alias("event_count")
    )
    name_structs = [
        struct(
            lit(column).alias("column_name"),
            normalize_summary_name(column).alias("stored_name"),
            fold(column).alias("full_name"),
        )
        for column in ACCESS_PATH_COLUMNS
    ]
    return (
        path_counts.select(inline(array(*name_structs)), "event_count")
        .groupBy("column_name", "stored_name", "full_name")
        .agg(F.sum("event_count").alias("event_count"))
        .groupBy("column_name", "stored_name")
        .agg(count("*").alias("full_names"), F.sum("event_count").alias("event_count"))
        .filter(col("full_names") > 1)
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Count each batch's events older than its watermark, the latest hour of any earlier batch.

    The merge reopens every hour with late events; ``max_hours_late`` is the required lookback.
    """
    hourly_counts = materialize(
        events.groupBy("batch_id", to_epoch_hour("start_time").alias("hour")).count()
    )
    batch_max_hours = hourly_counts.groupBy("batch_id").agg(
        F.max("hour").alias("newest")
    )
    order = GlobalOrder(batch_max_hours, ["batch_id"])
    watermarks = order.rows.select(
        "batch_id", order.earlier_max("newest").alias("reached")
    )
    hours_late = col("reached") - col("hour")
    return (
        hourly_counts.join(watermarks, "batch_id")
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("event_count"),
            from_epoch_hour(F.max("reached")).alias("newest_earlier_hour"),
            _sum_if(hours_late > 0, "count").alias("late_events"),
            count_if(hours_late > 0).alias("reopened_hours"),
            greatest(F.max(hours_late), lit(0)).alias("max_hours_late"),
        )
    )


def collection_gaps(summary: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours with no summary rows, where inactivity cannot be proven."""
    covered_hours = materialize(
        summary.select(to_epoch_hour("date_hour").alias("hour")).distinct()
    )
    order = GlobalOrder(covered_hours, ["hour"])
    lagged_df = order.rows.select("hour", order.earlier_max("hour").alias("previous"))
    return lagged_df.select(
        from_epoch_hour(col("previous") + 1).alias("gap_start"),
        from_epoch_hour(col("hour") - 1).alias("gap_end"),
        (col("hour") - col("previous") - 1).alias("missing_hours"),
    ).filter(col("missing_hours") > 0)


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
