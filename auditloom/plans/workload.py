"""Plan cache workload analysis: toxicity, CPU ranking, plan regressions and percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from auditloom.functions.handles import hex_handle
from auditloom.functions.numbers import is_at_least_multiple, integer_divide, wide
from auditloom.operators.joins import skew_join
from auditloom.operators.ordering import GlobalOrder
from auditloom.plans.metrics import classify, with_averages
from auditloom.sources.scratch import materialize

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 4000
# A single task merges the percentile digests of all partitions, so their count must be bounded.
MAX_DIGESTS = 4000


def toxicity_breakdown(stats: DataFrame) -> DataFrame:
    """Aggregate statements, plans, executions and time by toxicity reason and concern."""
    return (
        classify(stats)
        .groupBy("toxicity_reason", "concern")
        .agg(count("*").alias("statements"), *_workload_aggregates())
    )


def query_hash_workload(stats: DataFrame) -> DataFrame:
    """Rank queries by total CPU time across their plans and add the cumulative CPU share."""
    query_totals = (
        stats.filter(isnotnull("query_hash"))
        .groupBy("query_hash")
        .agg(*_workload_aggregates(), F.max("max_elapsed_time").alias("max_elapsed_us"))
    )
    order = GlobalOrder(materialize(query_totals), [-col("cpu_us"), "query_hash"])
    return order.rows.select(
        hex_handle("query_hash").alias("query_hash"),
        "plans",
        "executions",
        "cpu_us",
        "elapsed_us",
        "max_elapsed_us",
        order.row_number().alias("cpu_rank"),
        order.running_share("cpu_us").alias("cumulative_cpu_share"),
    )


def find_plan_regressions(stats: DataFrame, min_slowdown: int = 5) -> DataFrame:
    """Find plans averaging at least ``min_slowdown`` times as long as the query's fastest plan."""
    executions = F.sum("execution_count")
    plans = (
        stats.filter(isnotnull("query_hash"))
        .groupBy("query_hash", "plan_handle")
        .agg(
            executions.alias("executions"),
            integer_divide(F.sum(wide("total_elapsed_time")), executions).alias(
                "avg_elapsed_us"
            ),
        )
        .filter((col("executions") > 0) & (col("avg_elapsed_us") > 0))
    )
    # Aggregate and join instead of using a window, since query_hash can be heavily skewed.
    best_plans = plans.groupBy("query_hash").agg(
        F.min(struct("avg_elapsed_us", "plan_handle")).alias("best")
    )
    return (
        skew_join(plans, best_plans, ["query_hash"])
        .filter(
            is_at_least_multiple("avg_elapsed_us", min_slowdown, "best.avg_elapsed_us")
        )
        .select(
            hex_handle("query_hash").alias("query_hash"),
            hex_handle("plan_handle").alias("plan_handle"),
            "executions",
            "avg_elapsed_us",
            hex_handle("best.plan_handle").alias("best_plan_handle"),
            col("best.avg_elapsed_us").alias("best_avg_elapsed_us"),
            (col("avg_elapsed_us") / col("best.avg_elapsed_us")).alias("slowdown"),
        )
    )


def approx_plan_percentiles(
    stats: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    max_digests: int = MAX_DIGESTS,
) -> DataFrame:
    """Estimate percentiles of elapsed time, CPU time and logical reads for executed statements."""
    metric_columns = [
        "max_elapsed_us",
        "avg_elapsed_us",
        "avg_cpu_us",
        "avg_logical_reads",
    ]
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        with_averages(stats.filter(col("execution_count") > 0))
        .withColumnRenamed("max_elapsed_time", "max_elapsed_us")
        .coalesce(max_digests)
        .agg(
            count("*").alias("statements"),
            *(
                percentile_approx(column, quantiles, _PERCENTILE_ACCURACY).alias(column)
                for column in metric_columns
            ),
        )
    )
    return (
        estimates.unpivot("statements", metric_columns, "metric", "values")
        .select(
            "metric", "statements", posexplode("values").alias("index", "approx_value")
        )
        .withColumn("pct", get(lit(list(percentiles)), "index"))
        .select("metric", "pct", "statements", "approx_value")
    )


def _workload_aggregates() -> list[Column]:
    return [
        count_distinct("plan_handle").alias("plans"),
        F.sum("execution_count").alias("executions"),
        F.sum("total_elapsed_time").alias("elapsed_us"),
        F.sum("total_worker_time").alias("cpu_us"),
    ]
