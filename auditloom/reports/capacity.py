"""Database load over time, for capacity planning and maintenance scheduling.

All windows run over daily or hour-of-week aggregates, so their size depends on the date range
rather than on traffic volume.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    greatest,
    grouping,
    hour,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from auditloom.functions.names import case_fold_columns
from auditloom.functions.numbers import coalesce_zero, wide
from auditloom.functions.times import day_of, month_of
from auditloom.reports import filters

_HOURS_PER_WEEK = 7 * 24


def monthly_usage_totals(actions: DataFrame) -> DataFrame:
    """Roll up hits and distinct logins by month, database and application, with totals per level."""
    rollup_columns = ("month_start", "database_name", "application_name")
    # Pre-aggregate hourly rows by login, since rollup duplicates each input row once per level.
    login_totals = actions.groupBy(
        month_of("date_hour").alias("month_start"),
        *case_fold_columns("database_name", "application_name", "login_name"),
    ).agg(F.sum("hits").alias("hits"))
    rollup_level = (
        when(grouping("month_start") == 1, "all")
        .when(grouping("database_name") == 1, "month")
        .when(grouping("application_name") == 1, "database")
        .otherwise("application")
    )
    return (
        login_totals.rollup(*rollup_columns)
        .agg(
            rollup_level.alias("total_level"),
            F.sum("hits").alias("hits"),
            count_distinct("login_name").alias("logins"),
        )
        .filter(col("logins") > 0)
        .select("total_level", *rollup_columns, "hits", "logins")
    )


def find_maintenance_windows(actions: DataFrame, window_hours: int = 4) -> DataFrame:
    """Find each database's weekly window with the fewest hits, breaking ties by earliest start.

    ``start_slot`` counts hours from Monday 00:00, and a window may wrap from Sunday into Monday.
    """
    hour_of_week = weekday(day_of("date_hour")) * 24 + hour("date_hour")
    weekly_profiles = (
        actions.groupBy(*case_fold_columns("database_name"), hour_of_week.alias("slot"))
        .agg(F.sum("hits").alias("hits"))
        .groupBy("database_name")
        .agg(
            map_from_entries(collect_list(struct("slot", "hits"))).alias("week"),
            F.sum("hits").alias("total_hits"),
        )
    )
    candidate_windows = transform(
        sequence(lit(0), lit(_HOURS_PER_WEEK - 1)),
        lambda start: struct(
            sum(
                coalesce_zero(
                    try_element_at("week", (start + offset) % _HOURS_PER_WEEK)
                )
                for offset in range(window_hours)
            ).alias("window_hits"),
            start.alias("start_slot"),
        ),
    )
    return weekly_profiles.withColumn("quietest", array_min(candidate_windows)).select(
        "database_name", "quietest.start_slot", "quietest.window_hits", "total_hits"
    )


def usage_spikes(
    summary: DataFrame, min_ratio: int = 5, baseline_days: int = 28
) -> DataFrame:
    """Find days when a database's hits were at least ``min_ratio`` times its trailing daily average.

    A spike requires a full baseline period of history with at least one hit in it.
    """
    daily_hits = _aggregate_daily_hits(summary).withColumn(
        "day", unix_date("event_date")
    )
    history_window = Window.partitionBy("database_name").orderBy("day")
    scaled_hits = col("hits") * baseline_days
    return (
        daily_hits.withColumn(
            "prior_hits",
            F.sum("hits").over(history_window.rangeBetween(-baseline_days, -1)),
        )
        .withColumn("age", col("day") - F.min("day").over(history_window))
        .filter((col("age") >= baseline_days) & (col("prior_hits") > 0))
        .filter(scaled_hits >= col("prior_hits") * min_ratio)
        .withColumn("spike_ratio", try_divide(scaled_hits, "prior_hits"))
        .select("database_name", "event_date", "hits", "prior_hits", "spike_ratio")
    )


def database_growth_forecast(
    summary: DataFrame, year: int, days_ahead: int = 90
) -> DataFrame:
    """Forecast each database's daily hits ``days_ahead`` days past year end by linear regression.

    Day 0 is 1 January of ``year``. Missing days count as 0 hits; they add nothing to the
    closed-form least-squares sums, so no gap filling is needed.
    """
    first_day = date(year, 1, 1)
    num_days = (date(year + 1, 1, 1) - first_day).days
    mean_day = (num_days - 1) / 2
    sum_squared_deviations = num_days * (num_days**2 - 1) / 12

    year_summary = filters.between(
        summary, datetime(year, 1, 1), datetime.max.replace(year=year)
    )
    # Doubling the offset from the mean day makes it an integer, so the sum is exact in any order.
    doubled_offset = 2 * datediff("event_date", lit(first_day)) - (num_days - 1)
    slope = F.sum(doubled_offset * wide("hits")).cast("double") / (
        2 * sum_squared_deviations
    )
    intercept = F.sum("hits") / num_days - slope * mean_day
    return (
        _aggregate_daily_hits(year_summary)
        .groupBy("database_name")
        .agg(
            count("*").cast("int").alias("active_days"),
            slope.alias("slope"),
            intercept.alias("intercept"),
        )
        .withColumn(
            "forecast_hits",
            greatest(
                col("intercept") + col("slope") * (num_days - 1 + days_ahead), lit(0.0)
            ),
        )
    )


def _aggregate_daily_hits(summary: DataFrame) -> DataFrame:
    event_date = day_of("date_hour").alias("event_date")
    return summary.groupBy(*case_fold_columns("database_name"), event_date).agg(
        F.sum("hits").alias("hits")
    )
