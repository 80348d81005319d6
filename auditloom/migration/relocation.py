"""Migration of an existing audit store to a new server."""

from pyspark.sql import SparkSession

from auditloom.collection.store import AuditStore
from auditloom.collection.summary import SUMMARY_TABLE
from auditloom.functions.names import fold
from auditloom.operators.joins import upsert_by_key
from auditloom.settings import INSTANCE_NAME, TRACE_PATH, SiteConfig
from auditloom.sources.copying import copy_tables
from auditloom.sources.schemas import SCHEMAS
from auditloom.sources.scratch import Scratch
from auditloom.sources.tables import Tables, create_literal_df, replace_table

_SETTINGS_TABLE = "audit_settings"


def relocate_store(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    instance_name: str,
    trace_path: str,
    site: SiteConfig,
) -> AuditStore:
    """Copy the summary and settings, reset both collected tables and configure the new server.

    Target tables are overwritten and the source is not modified. All other settings, including the
    ignore lists, are preserved. Returns the new store, ready for its first collection cycle.
    """
    copy_tables(
        spark, source_dir, target_dir, [SUMMARY_TABLE, _SETTINGS_TABLE], replace=True
    )
    store = AuditStore(spark, target_dir, site=site)
    store.reset()
    update_settings(
        spark, target_dir, {INSTANCE_NAME: instance_name, TRACE_PATH: trace_path}
    )
    return store


def update_settings(spark: SparkSession, data_dir: str, values: dict[str, str]) -> None:
    """Upsert the given settings, replacing all their previous values and preserving the rest."""
    changes = create_literal_df(spark, list(values.items()), SCHEMAS[_SETTINGS_TABLE])
    updated = upsert_by_key(
        Tables(spark, data_dir)[_SETTINGS_TABLE], changes, [fold("param_name")]
    )
    with Scratch(spark) as scratch:
        replace_table(scratch.table(updated), data_dir, _SETTINGS_TABLE)
