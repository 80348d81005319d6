"""Global row numbers and running aggregates without a single-partition window."""

import json
import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
)

from auditloom.functions import ColumnOrName
from auditloom.functions.numbers import wide

# Each range maps to one task, and to one file on write. Ranges are sized to use every core, within
# these row bounds. Once MAX_RANGES is reached, they grow in size instead of in number.
MIN_RANGE_ROWS = 25_000
MAX_RANGE_ROWS = 2_000_000
MAX_RANGES = 50_000

_SAMPLES_PER_RANGE = 40
_MIN_SAMPLES = 4000
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def sort_with_salt(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort with the input partition ID as a tiebreaker, so a skewed key can span several tasks."""
    return (
        df.withColumn("_tie", spark_partition_id()).orderBy(*order, "_tie").drop("_tie")
    )


class GlobalOrder:
    """Range-partition a DataFrame in ascending order to compute global windows in parallel.

    Each range computes a local window and combines it with the aggregate of the preceding ranges.
    Spark's range partitioning resamples boundaries on every action, so this class samples them once
    and reuses them. Per-range aggregates then need only column-pruned scans, the full rows are
    shuffled once, and a task retried after executor loss receives the same rows.

    The input is read several times and must be deterministic. Select the returned columns from
    :attr:`rows`, whose partitions are then in sort order.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[ColumnOrName],
        *,
        where: Column | None = None,
        frame_rows: int | None = None,
        range_rows: int = MAX_RANGE_ROWS,
    ):
        """Sample the range boundaries and assign each row to a range.

        ``where`` is equivalent to filtering the input, but is not evaluated during sampling.
        ``frame_rows`` avoids a count when the input row count is known. ``range_rows`` lowers the
        maximum range size, for rows too wide for a task to hold the default number.
        """
        frame_rows = df.count() if frame_rows is None else frame_rows
        self._range_count = _range_count(df, frame_rows, range_rows)
        keyed = df.withColumn("_key", struct(*order))
        boundaries = _sample_range_boundaries(keyed, frame_rows, self._range_count)
        self._ranged = _assign_range_ids(
            keyed if where is None else keyed.filter(where), boundaries
        )
        self._window = Window.partitionBy("_range").orderBy(*order)
        self.rows = self._ranged.repartitionById(self._range_count, "_range")

    def count(self) -> int:
        """Return the row count of :attr:`rows`."""
        return sum(self._range_sizes)

    def row_number(self, start: int = 1) -> Column:
        """Return consecutive global row numbers beginning at ``start``."""
        offsets = accumulate(self._range_sizes, initial=start - 1)
        return _lookup_by_range(offsets, "bigint") + F.row_number().over(self._window)

    def running_share(self, column: str) -> Column:
        """Return an integer column's inclusive running total as a fraction of its grand total."""
        total = F.sum(wide(column))
        *offsets, grand_total = accumulate(self._per_range(total, 0), initial=0)
        local_total = total.over(
            self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_total = _lookup_by_range(offsets, "decimal(36,0)") + local_total
        return try_divide(running_total.cast("double"), lit(float(grand_total)))

    def earlier_max(self, column: str) -> Column:
        """Return an integer column's maximum over all preceding rows, or null for the first row."""
        prefix_maxima = accumulate(
            [None, *self._per_range(F.max(column), None)], _max_ignoring_none
        )
        local_max = F.max(column).over(
            self._window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return greatest(_lookup_by_range(prefix_maxima, "bigint"), local_max)

    @cached_property
    def _range_sizes(self) -> list[int]:
        return self._per_range(F.count("*"), 0)

    def _per_range(self, aggregate: Column, default: int | None) -> list[int | None]:
        """Collect an integer aggregate for each range, in range order."""
        values = dict(self._ranged.groupBy("_range").agg(aggregate).dropna().collect())
        return [
            int(values[index]) if index in values else default
            for index in range(self._range_count)
        ]


def _range_count(df: DataFrame, row_count: int, max_rows: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    range_rows = min(max(row_count / cores, MIN_RANGE_ROWS), MAX_RANGE_ROWS, max_rows)
    return min(max(math.ceil(row_count / range_rows), 2), MAX_RANGES)


def _sample_range_boundaries(
    keyed: DataFrame, row_count: int, range_count: int
) -> list:
    """Return the lower bound of every range except the first, as JSON values.

    Sampling affects how balanced the ranges are, but not the result.
    """
    sample_size = max(_SAMPLES_PER_RANGE * range_count, _MIN_SAMPLES)
    sample = keyed.select("_key").sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    sorted_sample = (
        sample.orderBy("_key")
        .limit(2 * sample_size)
        .select(to_json("_key", _JSON_TIMESTAMP_OPTIONS))
    )
    keys = [key for (key,) in sorted_sample.collect()] or ["null"]
    return [
        json.loads(keys[index * len(keys) // range_count])
        for index in range(1, range_count)
    ]


def _assign_range_ids(keyed: DataFrame, boundaries: list) -> DataFrame:
    """Replace ``_key`` with ``_range``, the number of boundaries less than or equal to the key.

    Uses binary search: each step compares the key with the midpoint of the row's search interval.
    """
    key_type = keyed.schema["_key"].dataType.simpleString()
    range_id = col("_range")
    ranged = keyed.withColumn("_range", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        step = 1 << bit
        midpoints = _literal_array(boundaries[step - 1 :: 2 * step], key_type)
        in_upper_half = get(midpoints, shiftright(range_id, bit + 1)) <= col("_key")
        ranged = ranged.withColumn(
            "_range", when(in_upper_half, range_id + step).otherwise(range_id)
        )
    return ranged.drop("_key")


def _lookup_by_range(values: Iterable[int | None], data_type: str) -> Column:
    """Look up each row's value by its range ID."""
    return get(_literal_array(list(values), data_type), "_range")


def _literal_array(values: list, data_type: str) -> Column:
    """Build an array literal from JSON to avoid one JVM call per element."""
    return from_json(
        lit(json.dumps(values)), f"array<{data_type}>", _JSON_TIMESTAMP_OPTIONS
    )


def _max_ignoring_none(first: int | None, second: int | None) -> int | None:
    return max((value for value in (first, second) if value is not None), default=None)
