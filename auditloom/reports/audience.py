"""Top users and approximate distinct user counts per database."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    try_divide,
    unix_date,
    xxhash64,
)

from auditloom.functions.names import fold, case_fold_columns
from auditloom.functions.times import day_of, month_of

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB, and less for small counts.
_SKETCH_PRECISION = 14


def get_top_database_users(actions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each database's ``top_n`` logins by hits, with their share of its total hits."""
    user_key = ["database_name", "login_name"]
    hit_totals = (
        actions.select(*case_fold_columns(*user_key), "date_hour", "hits")
        .groupingSets([user_key, ["database_name"]], *user_key)
        .agg(
            grouping("login_name").alias("is_total"),
            F.sum("hits").alias("hits"),
            F.max("date_hour").alias("last_access"),
        )
    )
    # Rank each database's total row ahead of its logins. Spark can then apply the top-N limit per
    # task before the shuffle, whereas a window sum would need all its logins in one task.
    rank_window = Window.partitionBy("database_name").orderBy(
        desc("is_total"), desc("hits"), "login_name"
    )
    return (
        hit_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .withColumn("hit_share", try_divide("hits", first("hits").over(rank_window)))
        .withColumn("user_rank", col("place") - 1)
        .filter(col("user_rank") > 0)
        .select(*user_key, "user_rank", "hits", "hit_share", "last_access")
    )


def approx_distinct_clients(summary: DataFrame) -> DataFrame:
    """Estimate distinct hosts, logins and clients per database and month, with exact hit totals.

    A client is a combination of host, login and application. Only sketches are shuffled.
    """
    columns_by_metric = {
        "approx_hosts": ("host_name",),
        "approx_logins": ("login_name",),
        "approx_clients": ("host_name", "login_name", "application_name"),
    }
    return summary.groupBy(
        *case_fold_columns("database_name"), month_of("date_hour").alias("month_start")
    ).agg(
        F.sum("hits").alias("hits"),
        *(
            hll_sketch_estimate(_build_hll_sketch(*columns)).alias(metric)
            for metric, columns in columns_by_metric.items()
        ),
    )


def approx_rolling_logins(actions: DataFrame, days: int = 30) -> DataFrame:
    """Estimate daily and rolling distinct logins for each database and active day.

    Merging daily HLL sketches counts a login once even if it was active on several days, and
    avoids duplicating rows across overlapping windows.
    """
    daily_sketches = actions.groupBy(
        *case_fold_columns("database_name"), day_of("date_hour").alias("event_date")
    ).agg(_build_hll_sketch("login_name").alias("logins"))
    rolling_window = (
        Window.partitionBy("database_name")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_sketch = hll_union_agg("logins").over(rolling_window)
    return daily_sketches.select(
        "database_name",
        "event_date",
        hll_sketch_estimate("logins").alias("approx_day_logins"),
        hll_sketch_estimate(rolling_sketch).alias(f"approx_{days}_day_logins"),
    )


def _build_hll_sketch(*columns: str) -> Column:
    """Build an HLL sketch of the case-folded columns, hashed first because sketches skip ``''``."""
    return hll_sketch_agg(xxhash64(*map(fold, columns)), _SKETCH_PRECISION)
