"""Jobs for ingesting exports and copying tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from auditloom.sources import copying, exports, snapshots
from auditloom.sources.scratch import new_folder


def read_trace_exports(
    spark: SparkSession,
    export_dir: str,
    *,
    store_dir: str | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Read a directory of rotated CSV, JSON Lines and Parquet trace exports as a typed DataFrame.

    Malformed records are quarantined in ``store_dir`` and their count is logged. Set ``crlf`` if
    the CSV files use CRLF line endings.
    """
    store_dir = store_dir or new_folder(spark, "exports")
    events_df, _ = exports.load_trace_exports(spark, export_dir, store_dir, crlf)
    return events_df


def load_snapshots(
    spark: SparkSession,
    export_dir: str,
    *,
    store_dir: str | None = None,
    names: Sequence[str] = snapshots.SNAPSHOT_TABLES,
    file_format: str = "json",
    crlf: bool = False,
) -> DataFrame:
    """Load text exports of the catalog and the plan cache into typed tables, and profile them.

    Each export is a file or directory named after its table. ``names`` may list any input tables.
    """
    store_dir = store_dir or new_folder(spark, "snapshots")
    tables = snapshots.load_snapshots(
        spark, export_dir, store_dir, names, file_format, crlf
    )
    return snapshots.profile_tables(tables)


def copy_tables(
    spark: SparkSession,
    source_dir: str,
    *,
    target_dir: str,
    names: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    replace: bool = False,
) -> DataFrame:
    """Copy the named tables, or all non-excluded ones, and report source and target row counts."""
    results = copying.copy_tables(
        spark, source_dir, target_dir, names, exclude, replace
    )
    return copying.build_copy_report(spark, source_dir, target_dir, results)
