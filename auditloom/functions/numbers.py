"""Overflow-safe integer arithmetic that does not raise in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_multiply, when

from auditloom.functions import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide integers, truncating toward zero. Return null if the divisor is zero."""
    divisor = as_column(divisor)
    return when(divisor != 0, call_function("div", dividend, divisor))


def is_at_least_multiple(
    number: ColumnOrName, factor: int, base: ColumnOrName
) -> Column:
    """Check ``number >= factor * base`` for a positive factor, even if the product overflows."""
    threshold = try_multiply(base, lit(factor))
    return coalesce(as_column(number) >= threshold, as_column(base) < 0)


def wide(number: ColumnOrName) -> Column:
    """Cast a ``bigint`` to an exact decimal so that sums and products can exceed 64 bits."""
    return as_column(number).cast("decimal(19,0)")


def micros_to_seconds(microseconds: ColumnOrName) -> Column:
    """Convert microseconds to fractional seconds."""
    return as_column(microseconds) / 1_000_000.0


def coalesce_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))
