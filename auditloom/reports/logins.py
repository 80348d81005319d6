"""Reports on shared logins, dormant logins and disabled logins that are still in use."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    min_by,
    struct,
)

from auditloom.collection.rollup import SUMMARY_LOGIN_WIDTH
from auditloom.functions.names import fold, case_fold_columns, keep_right
from auditloom.functions.times import timestamp_ntz_literal, years_before
from auditloom.migration.accounts import DB_LOGIN, active_principals
from auditloom.operators.joins import skew_join


def shared_logins(actions: DataFrame) -> DataFrame:
    """Return logins used from multiple known hosts in the same hour."""
    shared_hours = (
        actions.select("date_hour", *case_fold_columns("login_name", "host_name"))
        .filter((col("login_name") != "") & (col("host_name") != ""))
        .groupBy("login_name", "date_hour")
        .agg(count_distinct("host_name").alias("hosts"))
        .filter(col("hosts") > 1)
    )
    peak_hour_sort_key = struct(-col("hosts"), "date_hour")
    return shared_hours.groupBy("login_name").agg(
        count("*").alias("shared_hours"),
        F.max("hosts").alias("peak_hosts"),
        min_by("date_hour", peak_hour_sort_key).alias("peak_hour"),
        F.max("date_hour").alias("last_shared"),
    )


def dormant_logins(
    principals: DataFrame, summary: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each host's enabled database logins that have no recorded access in the past year."""
    enabled_logins = (
        active_principals(principals)
        .filter(col("principal_kind") == DB_LOGIN)
        .withColumn("summary_login", keep_right("principal_name", SUMMARY_LOGIN_WIDTH))
    )
    last_access_by_login = summary.groupBy(
        fold("login_name").alias("summary_login")
    ).agg(F.max("date_hour").alias("last_access"))
    return (
        skew_join(enabled_logins, last_access_by_login, ["summary_login"], "left")
        .filter(
            isnull("last_access")
            | (col("last_access") <= timestamp_ntz_literal(years_before(as_of)))
        )
        .select("host_name", col("principal_name").alias("login_name"), "last_access")
    )


def disabled_login_activity(principals: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize activity by logins that are disabled on at least one host and enabled on none."""
    disabled_logins = (
        principals.filter(col("principal_kind") == DB_LOGIN)
        .groupBy(fold("principal_name").alias("login_name"))
        .agg(bool_or("is_enabled").alias("is_enabled"))
        .filter(~col("is_enabled"))
    )
    activity = events.groupBy(
        *case_fold_columns("login_name", "database_name", "host_name")
    ).agg(
        count("*").alias("event_count"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )
    return skew_join(activity, disabled_logins, ["login_name"], "left_semi")
