"""Migration-planning jobs.

Each job reads its tables from ``data_dir``. ``host_map`` is the path of a Parquet table that
overrides the host map in that directory. Plans and manifests are written to ``store_dir``, which
defaults to a new directory under the session's checkpoint directory.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditloom import defaults
from auditloom.migration import (
    access,
    accounts,
    dependencies,
    hosts,
    manifest,
    permissions,
)
from auditloom.migration.groups import GroupDirectory
from auditloom.migration.relocation import relocate_store
from auditloom.reports import filters
from auditloom.settings import SiteConfig
from auditloom.sources.schemas import SCHEMAS
from auditloom.sources.scratch import new_folder
from auditloom.sources.tables import Tables, store_table

log = logging.getLogger(__name__)


def validate_host_map(
    spark: SparkSession, data_dir: str, *, host_map: str | None = None
) -> DataFrame:
    """Check the host map for missing names, identical source and target hosts, and conflicts."""
    return hosts.validate_host_map(_read_host_map(spark, data_dir, host_map))


def active_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fleet's enabled local users and its enabled, non-system database logins."""
    return accounts.active_principals(Tables(spark, data_dir)["host_principals"])


def classify_memberships(
    spark: SparkSession, data_dir: str, *, domain_prefix: str = defaults.DOMAIN_PREFIX
) -> DataFrame:
    """Classify the direct members of every group as domain or local accounts."""
    return accounts.classify_memberships(
        Tables(spark, data_dir)["host_principals"], domain_prefix
    )


def nested_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand nested local and domain groups to every direct and indirect member."""
    return GroupDirectory(Tables(spark, data_dir)["host_principals"]).members()


def group_nesting_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group membership cycles, where a grant to one group applies to all of them."""
    return GroupDirectory(Tables(spark, data_dir)["host_principals"]).cycles()


def account_migration_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    host_map: str | None = None,
    domain_prefix: str = defaults.DOMAIN_PREFIX,
    store_dir: str | None = None,
) -> DataFrame:
    """List the users, logins and group memberships to create on each target host.

    Writes the plan to the ``account_migration_plan`` table and invalid host map rows to
    ``rejected_moves``, overwriting both tables.
    """
    store_dir = store_dir or new_folder(spark, "account-plan")
    host_map_df = _read_host_map(spark, data_dir, host_map)
    if rejected_count := store_table(
        hosts.get_rejected_moves(host_map_df), store_dir, "rejected_moves"
    ).count():
        log.warning(
            "%d planned moves are unusable; see rejected_moves in %s.",
            rejected_count,
            store_dir,
        )
    principals = Tables(spark, data_dir)["host_principals"]
    plan = accounts.build_account_migration_plan(
        principals, hosts.get_host_moves(host_map_df), domain_prefix
    )
    return store_table(plan, store_dir, "account_migration_plan")


def share_manifest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write and return the manifest of visible shares with their share and folder permissions."""
    manifest_df = manifest.read_manifest(
        spark, _store_manifest(spark, data_dir, store_dir)
    )
    return manifest.merge_manifest_pages(manifest_df)


def flatten_permissions(
    spark: SparkSession, data_dir: str, *, manifest_dir: str | None = None
) -> DataFrame:
    """Explode a stored share manifest into one row per share and ACL entry.

    Reads the manifest that ``share_manifest`` wrote to ``manifest_dir``, or writes one if omitted.
    """
    manifest_df = manifest.read_manifest(
        spark, manifest_dir or _store_manifest(spark, data_dir)
    )
    return manifest.flatten_permissions(manifest_df).drop("share_description")


def share_migration_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    host_map: str | None = None,
    drive_map: Mapping[str, str] = defaults.DRIVE_MAP,
    manifest_dir: str | None = None,
) -> DataFrame:
    """List each migrating host's visible shares with their new paths and the permissions to apply.

    Reads the manifest that ``share_manifest`` wrote to ``manifest_dir``, or writes one if omitted.
    This allows one fleet-wide manifest to be reused across migration waves.
    """
    moves = _read_moves(spark, data_dir, host_map)
    manifest_df = manifest.read_manifest(
        spark, manifest_dir or _store_manifest(spark, data_dir)
    )
    return permissions.share_migration_plan(manifest_df, moves, drive_map)


def final_file_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folder rules in effect after applying each share's ACL entries in order."""
    return permissions.final_file_rules(Tables(spark, data_dir)["acl_entries"])


def remap_permissions(
    spark: SparkSession, data_dir: str, *, host_map: str | None = None
) -> DataFrame:
    """Rewrite the permission inventory to use post-migration host names."""
    moves = _read_moves(spark, data_dir, host_map)
    return permissions.remap_permissions(Tables(spark, data_dir)["acl_entries"], moves)


def stranded_permissions(
    spark: SparkSession, data_dir: str, *, host_map: str | None = None
) -> DataFrame:
    """Find ACL entries on other hosts that reference a migrating host's accounts and will break."""
    moves = _read_moves(spark, data_dir, host_map)
    return permissions.stranded_permissions(
        Tables(spark, data_dir)["acl_entries"], moves
    )


def share_name_conflicts(
    spark: SparkSession, data_dir: str, *, host_map: str | None = None
) -> DataFrame:
    """Find shares that cannot be created on their target host because of a name collision."""
    moves = _read_moves(spark, data_dir, host_map)
    return permissions.share_name_conflicts(
        Tables(spark, data_dir)["file_shares"], moves
    )


def orphaned_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ACL entries for local accounts that would not exist after migration."""
    tables = Tables(spark, data_dir)
    return permissions.orphaned_permissions(
        tables["acl_entries"], tables["host_principals"]
    )


def effective_share_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share-level access through nested groups; denies take precedence."""
    tables = Tables(spark, data_dir)
    directory = GroupDirectory(tables["host_principals"])
    return access.effective_share_access(
        tables["file_shares"], tables["acl_entries"], directory
    )


def effective_folder_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's shared folder rights through nested groups, minus denied rights."""
    tables = Tables(spark, data_dir)
    directory = GroupDirectory(tables["host_principals"])
    return access.effective_folder_access(
        tables["file_shares"], tables["acl_entries"], directory
    )


def folder_rights_lost(
    spark: SparkSession, data_dir: str, *, host_map: str | None = None
) -> DataFrame:
    """Find folder rights and denies lost in migration when later entries overwrite earlier ones."""
    tables = Tables(spark, data_dir)
    moves = _read_moves(spark, data_dir, host_map)
    return access.folder_rights_lost(
        tables["file_shares"], tables["acl_entries"], moves
    )


def migration_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    host_map: str | None = None,
    as_of: datetime = defaults.AS_OF,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """List the databases each migrating host used in the past year."""
    tables = Tables(spark, data_dir, site)
    actions = filters.filter_recent_legit_actions(
        tables["stored_summary"], tables.settings(), as_of
    )
    moves = _read_moves(spark, data_dir, host_map)
    return dependencies.migration_impact(actions, moves)


def database_affinity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Find databases that shared client hosts in the past year and are best migrated together."""
    return dependencies.compute_database_affinity(
        _load_client_actions(spark, data_dir, as_of, site)
    )


def cutover_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Group client hosts that are connected by shared logins and must be cut over together."""
    return dependencies.find_cutover_groups(
        _load_client_actions(spark, data_dir, as_of, site)
    )


def relocate_audit_store(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    instance_name: str = defaults.NEW_INSTANCE_NAME,
    trace_path: str = defaults.NEW_TRACE_PATH,
    site: SiteConfig = defaults.SITE,
) -> DataFrame:
    """Migrate auditing to a new server, collect the first batch and return legitimate actions."""
    target_dir = target_dir or new_folder(spark, "store")
    store = relocate_store(spark, data_dir, target_dir, instance_name, trace_path, site)
    store.collect_as_next_batch(Tables(spark, data_dir)["trace_events"])
    return filters.filter_legit_actions(
        store.summary.read(), Tables(spark, target_dir, site).settings()
    )


def _read_host_map(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    if path:
        return spark.read.schema(SCHEMAS["host_map"]).parquet(path)
    return Tables(spark, data_dir)["host_map"]


def _read_moves(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    return hosts.get_host_moves(_read_host_map(spark, data_dir, path))


def _store_manifest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> str:
    """Write the share manifest for ``data_dir`` and return the output directory."""
    tables = Tables(spark, data_dir)
    store_dir = store_dir or new_folder(spark, "manifest")
    manifest.write_manifest(tables["file_shares"], tables["acl_entries"], store_dir)
    return store_dir


def _load_client_actions(
    spark: SparkSession, data_dir: str, as_of: datetime, site: SiteConfig
) -> DataFrame:
    """Load the past year's legitimate actions from known hosts.

    Ignored hosts are excluded because jump hosts would link otherwise unrelated workloads.
    """
    tables = Tables(spark, data_dir, site)
    settings = tables.settings()
    actions = filters.filter_recent_legit_actions(
        tables["stored_summary"], settings, as_of
    )
    return filters.exclude_ignored_hosts(actions, settings)
