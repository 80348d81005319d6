"""Range predicates for sets of batch IDs or days, enabling data skipping via file statistics."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range predicates are evaluated sequentially, so a set lookup is faster above this limit.
_MAX_RANGE_TESTS = 32


def consecutive_ranges(numbers: Iterable[int]) -> list[list[int]]:
    """Collapse consecutive integers into inclusive ``[first, last]`` ranges.

    Years of consecutive hourly batch IDs reduce to a single range.
    """
    ranges: list[list[int]] = []
    for number in sorted(numbers):
        if ranges and ranges[-1][1] == number - 1:
            ranges[-1][1] = number
        else:
            ranges.append([number, number])
    return ranges


def is_among(column: str, numbers: Collection[int]) -> Column:
    """Check whether an integer column's value is in ``numbers``."""
    return _in_ranges(
        column, numbers, lambda low, high: f"{column} >= {low} AND {column} <= {high}"
    )


def is_on_days(column: str, days: Collection[int]) -> Column:
    """Check whether a timestamp falls on one of ``days``, given as days since the Unix epoch."""

    def midnight_sql(day: int) -> str:
        return f"CAST(date_from_unix_date({day}) AS TIMESTAMP_NTZ)"

    def range_sql(first_day: int, last_day: int) -> str:
        return f"{column} >= {midnight_sql(first_day)} AND {column} < {midnight_sql(last_day + 1)}"

    return _in_ranges(f"unix_date(date({column}))", days, range_sql)


def _in_ranges(
    expr: str, values: Collection[int], range_sql: Callable[[int, int], str]
) -> Column:
    """Check whether SQL ``expr`` is in ``values``. ``range_sql`` builds each range predicate."""
    ranges = consecutive_ranges(values)
    if len(ranges) <= _MAX_RANGE_TESTS:
        return F.expr(
            " OR ".join(range_sql(first, last) for first, last in ranges) or "false"
        )
    in_list = ", ".join(map(str, values))
    return F.expr(f"{range_sql(min(values), max(values))} AND {expr} IN ({in_list})")
