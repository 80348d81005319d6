"""Per-execution metrics and classification rules for cached statements.

Rules compare times in integer microseconds. Comparisons with null never match, for example when a
statement has never been executed.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, greatest, least, lit, try_divide, when

from auditloom.functions.handles import hex_handle
from auditloom.functions.numbers import (
    is_at_least_multiple,
    micros_to_seconds,
    integer_divide,
    wide,
)

_MICROS_PER_SECOND = 1_000_000

# Thresholds for the toxicity_reason column.
OUTLIER_FACTOR = 10
VERY_SLOW_US = 30 * _MICROS_PER_SECOND
RARE_EXECUTIONS = 3
EXPENSIVE_US = 5 * _MICROS_PER_SECOND
WAITING_FACTOR = 5

# Lower thresholds for the concern column, which determines whether a statement is toxic.
CONCERN_FACTOR = 5
CONCERN_MAX_US = 10 * _MICROS_PER_SECOND
CONCERN_RARE_US = 3 * _MICROS_PER_SECOND


def with_averages(stats: DataFrame) -> DataFrame:
    """Add ``avg_elapsed_us``, ``avg_cpu_us`` and ``avg_logical_reads``, truncated to integers."""
    total_cols = {
        "avg_elapsed_us": "total_elapsed_time",
        "avg_cpu_us": "total_worker_time",
        "avg_logical_reads": "total_logical_reads",
    }
    return stats.withColumns(
        {
            name: integer_divide(total, "execution_count")
            for name, total in total_cols.items()
        }
    )


def classify(stats: DataFrame) -> DataFrame:
    """Add averages, ``toxicity_reason`` and ``concern``. Each label uses its first matching rule.

    The two rule sets can disagree: a wait-bound statement can have a reason but no concern.
    """
    max_elapsed = col("max_elapsed_time")
    avg_elapsed = col("avg_elapsed_us")
    is_rare = col("execution_count") <= RARE_EXECUTIONS
    reason = (
        when(is_at_least_multiple(max_elapsed, OUTLIER_FACTOR, avg_elapsed), "outlier")
        .when(max_elapsed >= VERY_SLOW_US, "very_slow")
        .when(is_rare & (avg_elapsed >= EXPENSIVE_US), "rare_expensive")
        .when(
            is_at_least_multiple(avg_elapsed, WAITING_FACTOR, "avg_cpu_us"), "waiting"
        )
        .otherwise("ok")
    )
    concern = (
        when(
            is_at_least_multiple(max_elapsed, CONCERN_FACTOR, avg_elapsed), "max_5x_avg"
        )
        .when(max_elapsed >= CONCERN_MAX_US, "max_10s")
        .when(is_rare & (avg_elapsed >= CONCERN_RARE_US), "rare_3s")
        .otherwise("")
    )
    return with_averages(stats).withColumns(
        {"toxicity_reason": reason, "concern": concern}
    )


def toxic_only(stats: DataFrame) -> DataFrame:
    """Classify statements and return those with a non-empty ``concern``."""
    return classify(stats).filter(col("concern") != "")


def toxicity_score() -> Column:
    """Slowest over average time plus average time over average CPU, as ``decimal(10,2)``.

    It is null if a divisor is 0 or the sum is too large. Rounding is half up and exact: the sum is
    first floored to half-hundredths in integer arithmetic, since floating point misplaces ties.
    """
    durations = [
        col(name) for name in ("max_elapsed_time", "avg_elapsed_us", "avg_cpu_us")
    ]
    max_elapsed, avg_elapsed, avg_cpu = durations
    approx_score = try_divide(max_elapsed, avg_elapsed) + try_divide(
        avg_elapsed, avg_cpu
    )
    # Decimal division is much slower, so use it only when the products could overflow 64 bits.
    scaled_score = when(
        greatest(*durations) < 1 << 31, _compute_scaled_score(*durations)
    ).otherwise(_compute_scaled_score(*map(wide, durations)))
    exact_score = scaled_score.cast("decimal(12,0)") * lit(Decimal("0.005"))
    return when(
        least(*durations) < 0, approx_score.try_cast("decimal(10,2)")
    ).when(  # Corrupt counter
        approx_score < 1e9, exact_score.try_cast("decimal(10,2)")
    )


def eviction_statement(plan_handle: str = "plan_handle") -> Column:
    """Build the command that evicts a plan from the cache. The library never executes it."""
    return concat(lit("DBCC FREEPROCCACHE ("), hex_handle(plan_handle), lit(");"))


def plan_metrics(stats: DataFrame) -> DataFrame:
    """Return each statement's total and per-execution times in seconds, and its average reads."""
    return with_averages(stats).select(
        hex_handle("plan_handle").alias("plan_handle"),
        hex_handle("query_hash").alias("query_hash"),
        "execution_count",
        micros_to_seconds("total_elapsed_time").alias("total_elapsed_sec"),
        micros_to_seconds("max_elapsed_time").alias("max_elapsed_sec"),
        micros_to_seconds("min_elapsed_time").alias("min_elapsed_sec"),
        micros_to_seconds("avg_elapsed_us").alias("avg_elapsed_sec"),
        micros_to_seconds("total_worker_time").alias("total_cpu_sec"),
        micros_to_seconds("avg_cpu_us").alias("avg_cpu_sec"),
        "avg_logical_reads",
    )


def _compute_scaled_score(
    max_elapsed: Column, avg_elapsed: Column, avg_cpu: Column
) -> Column:
    """Compute ``floor(200 * (max_elapsed / avg_elapsed + avg_elapsed / avg_cpu))``.

    Uses integer quotients and remainders to keep the result exact.
    """
    scaled_max = max_elapsed * 200
    scaled_avg = avg_elapsed * 200
    has_carry = (scaled_max % avg_elapsed) * avg_cpu >= (
        avg_cpu - scaled_avg % avg_cpu
    ) * avg_elapsed
    return (
        integer_divide(scaled_max, avg_elapsed)
        + integer_divide(scaled_avg, avg_cpu)
        + has_carry.cast("int")
    )
