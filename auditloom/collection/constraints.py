"""Violation counts for key, not-null and width constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, length, lit, octet_length

from auditloom.collection.events import AUDIT_WIDTHS
from auditloom.collection.rollup import SUMMARY_HOST_WIDTH, SUMMARY_LOGIN_WIDTH
from auditloom.functions.names import fold
from auditloom.functions.numbers import coalesce_zero
from auditloom.sources.schemas import SUMMARY_KEY


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. String keys are compared case-folded; widths are in characters."""

    table: str
    key: Sequence[str]
    not_null: Sequence[str] = ()
    widths: Sequence[tuple[str, int]] = ()


# Constraints that a relational version of the audit and summary tables would enforce on its input.
TRACE_CONSTRAINTS = Constraints(
    "trace_events",
    key=("source_seq",),
    not_null=("host_name", "login_name", "database_name", "database_id", "start_time"),
    widths=(
        ("host_name", SUMMARY_HOST_WIDTH),
        ("login_name", SUMMARY_LOGIN_WIDTH),
        *AUDIT_WIDTHS.items(),
    ),
)
SUMMARY_CONSTRAINTS = Constraints("stored_summary", key=SUMMARY_KEY)


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return the number of ``violations`` for each ``rule_name``, including rules with none.

    A key shared by n rows counts as n - 1 violations.
    """
    dtypes = dict(df.dtypes)
    key_columns = [
        fold(column) if dtypes[column] == "string" else column
        for column in constraints.key
    ]
    key_counts = df.groupBy(*key_columns).count()
    key_violations = key_counts.select(
        lit(f"key:{constraints.table}").alias("rule_name"),
        coalesce_zero(F.sum(col("count") - 1)).alias("violations"),
    )

    predicates = {
        f"not_null:{column}": isnull(column) for column in constraints.not_null
    }
    for column, width in constraints.widths:
        # Byte length is cheap, so check it first and count characters only for the few long values.
        is_too_long = (octet_length(column) > width) & (length(column) > width)
        predicates[f"width:{column}:{width}"] = is_too_long
    if not predicates:
        return key_violations
    violation_counts = df.agg(
        *(count_if(predicate).alias(rule) for rule, predicate in predicates.items())
    )
    return violation_counts.unpivot(
        [], list(predicates), "rule_name", "violations"
    ).unionByName(key_violations)
