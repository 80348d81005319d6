"""Bulk table copies between data directories."""

import logging
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType, StructField, StructType

from auditloom.session import for_each_table
from auditloom.sources import files
from auditloom.sources.stored import get_table_journal
from auditloom.sources.tables import (
    create_literal_df,
    replace_table,
    list_tables,
    get_table_path,
)

log = logging.getLogger(__name__)

# Target subdirectory with one folder per table, holding each copy attempt's start and end markers.
_ATTEMPTS_FOLDER = "_copies"


def copy_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    names: Collection[str] | None = None,
    exclude: Collection[str] = (),
    replace: bool = False,
) -> dict[str, str]:
    """Copy the named tables (all by default) and return the outcome for each.

    The outcome is ``excluded`` if the table is in ``exclude``, ``copied`` if it was missing from
    the target, and otherwise ``replaced`` or ``skipped`` according to ``replace``. A partial copy
    left by an interrupted run is treated as missing. The source is never modified.
    """
    files.validate_no_overlap(spark, source_dir, target_dir)
    available = set(list_tables(spark, source_dir))
    requested = available if names is None else set(names)
    if missing := sorted(requested - available):
        raise FileNotFoundError(f"{source_dir} has no table {', '.join(missing)}.")

    def process_table(name: str) -> str:
        if name in exclude:
            return "excluded"
        outcome = _copy_table(spark, source_dir, target_dir, name, replace)
        log.info("Table %s: %s.", name, outcome)
        return outcome

    return for_each_table(spark, sorted(requested), process_table)


def build_copy_report(
    spark: SparkSession, source_dir: str, target_dir: str, outcomes: Mapping[str, str]
) -> DataFrame:
    """Return each table's outcome and current source and target row counts (null if missing)."""
    dirs_by_count_column = {"source_rows": source_dir, "target_rows": target_dir}
    outcomes_df = create_literal_df(
        spark,
        [(name, outcome, None, None) for name, outcome in outcomes.items()],
        "table_name string, outcome string, source_rows bigint, target_rows bigint",
    )
    # An empty schema lets the scan read row counts from the Parquet footers.
    reader = spark.read.schema(StructType())
    count_dfs = [
        reader.parquet(path).select(
            lit(name).alias("table_name"), count("*").alias(count_column)
        )
        for name in outcomes
        for count_column, folder in dirs_by_count_column.items()
        if files.exists(spark, path := get_table_path(folder, name))
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs, outcomes_df
    )
    agg_exprs = (
        F.max(column).alias(column) for column in ("outcome", *dirs_by_count_column)
    )
    return combined_df.groupBy("table_name").agg(*agg_exprs)


def _copy_table(
    spark: SparkSession, source_dir: str, target_dir: str, name: str, replace: bool
) -> str:
    marker_dir = files.join(target_dir, _ATTEMPTS_FOLDER, name)
    attempts = len(list(files.list_names(spark, marker_dir, "*.started")))
    was_interrupted = attempts > 0 and not files.exists(
        spark, files.join(marker_dir, f"{attempts}.ended")
    )
    has_complete_target = (
        files.exists(spark, get_table_path(target_dir, name)) and not was_interrupted
    )
    if has_complete_target and not replace:
        return "skipped"
    if get_table_journal(spark, source_dir, name).read().staged:
        raise RuntimeError(
            f"A merge into {name} is unfinished. Run its job again, then copy."
        )

    files.create_text(
        spark, files.join(marker_dir, f"{attempts + 1}.started"), str(source_dir)
    )
    _copy_content(spark, source_dir, target_dir, name)
    files.create_text(
        spark, files.join(marker_dir, f"{attempts + 1}.ended"), str(source_dir)
    )
    return "replaced" if has_complete_target else "copied"


def _copy_content(
    spark: SparkSession, source_dir: str, target_dir: str, name: str
) -> None:
    """Copy rows, partition layout and journal, so that collection can resume at the target."""
    source_path = get_table_path(source_dir, name)
    partition_by = _discover_partition_columns(spark, source_path)
    # Read partition values as strings to preserve the exact partition directory names.
    fields = [
        StructField(field.name, StringType()) if field.name in partition_by else field
        for field in spark.read.option("mergeSchema", "true")
        .parquet(source_path)
        .schema
    ]
    source_df = spark.read.schema(StructType(fields)).parquet(source_path)
    replace_table(source_df, target_dir, name, partition_by)

    journal = get_table_journal(spark, source_dir, name)
    if not journal.is_empty():
        get_table_journal(spark, target_dir, name).write(journal.read())


def _discover_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    partition_dir = next(files.list_names(spark, folder, "*=*"), None)
    if partition_dir is None:
        return []
    return [
        partition_dir.partition("=")[0],
        *_discover_partition_columns(spark, files.join(folder, partition_dir)),
    ]
