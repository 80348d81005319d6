"""Reports on new and lapsed access paths."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lag, lit

from auditloom.collection.rollup import summary_path_columns
from auditloom.functions.names import case_fold_columns
from auditloom.functions.times import day_of
from auditloom.operators.joins import skew_join
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS


def new_access_paths(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Return access paths in ``events`` but not in ``summary``, flagging previously seen logins."""
    event_paths = events.groupBy(*summary_path_columns()).agg(
        F.min("start_time").alias("first_seen"), count("*").alias("event_count")
    )
    new_paths = event_paths.join(
        summary.select(*case_fold_columns(*ACCESS_PATH_COLUMNS)).distinct(),
        list(ACCESS_PATH_COLUMNS),
        "left_anti",
    )
    known_logins = summary.select(
        *case_fold_columns("login_name"), lit(True).alias("known_login")
    ).distinct()
    return skew_join(new_paths, known_logins, ["login_name"], "left").select(
        *ACCESS_PATH_COLUMNS,
        "first_seen",
        "event_count",
        isnotnull("known_login").alias("known_login")
    )


def lapsed_access_paths(
    actions: DataFrame, as_of: datetime, min_days: int, factor: int
) -> DataFrame:
    """Return regularly used access paths that have been inactive for unusually long.

    A path is regular if it was used on at least ``min_days`` days. It has lapsed if the days from
    its last use to ``as_of`` exceed ``factor`` times its longest previous gap, so a daily client is
    flagged within days and a monthly job only after months.
    """
    active_days = actions.select(
        *case_fold_columns(*ACCESS_PATH_COLUMNS), day_of("date_hour").alias("day")
    ).distinct()
    previous_day = lag("day").over(
        Window.partitionBy(*ACCESS_PATH_COLUMNS).orderBy("day")
    )
    return (
        active_days.withColumn("pause", datediff("day", previous_day))
        .groupBy(*ACCESS_PATH_COLUMNS)
        .agg(
            count("*").alias("active_days"),
            F.max("day").alias("last_day"),
            F.max("pause").alias("longest_pause_days"),
        )
        .withColumn("silent_days", datediff(lit(as_of.date()), "last_day"))
        .filter(col("active_days") >= min_days)
        .filter(col("silent_days") > col("longest_pause_days") * factor)
    )
