"""Partitioning schemes and partition pruning for stored tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from auditloom.functions.times import day_of

# Partition column of date-partitioned tables. Each value is a day, such as "2025-01-06".
PERIOD_COLUMN = "period"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the expression that computes it."""

    column: str
    data_type: str
    value: Column


def partition_by_number(column: str) -> Partitioning:
    """Partition by a numeric column that the writer assigns."""
    return Partitioning(column, "bigint", col(column))


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Partition by the calendar day of a timestamp column."""
    return Partitioning(PERIOD_COLUMN, "string", day_of(timestamp_col).cast("string"))


def prune_date_partitions(
    df: DataFrame, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Prune partitions outside an inclusive date range. No-op if ``df`` is not date-partitioned."""
    if PERIOD_COLUMN not in df.columns:
        return df
    return df.filter(col(PERIOD_COLUMN).cast("date").between(start_date, end_date))
