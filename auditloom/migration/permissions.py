"""Resolution and migration of share and folder ACL entries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    row_number,
    substring_index,
    when,
)

from auditloom.functions.names import account_prefix, fold, case_fold_columns
from auditloom.migration.accounts import GROUP, LOCAL_USER, is_kind
from auditloom.migration.hosts import remap_account, remap_path
from auditloom.migration.manifest import (
    ENTRY_COLUMNS,
    FILE_LAYER,
    flatten_permissions,
    filter_visible_shares,
)
from auditloom.operators.joins import skew_join

SHARE_KEY = ("host_name", "share_name")
GRANTEE_KEY = (*SHARE_KEY, "account_name")


def final_file_rules(entries: DataFrame) -> DataFrame:
    """Return the folder rules in effect after applying each share's ACL entries in order.

    A later entry overwrites an earlier one with the same account and access type, so an account
    can have both an allow and a deny rule, and rights are never merged.
    """
    rules = entries.filter(col("acl_layer") == FILE_LAYER).select(
        *case_fold_columns(*GRANTEE_KEY),
        "access_type",
        "ordinal",
        "rights",
        "inheritance",
        "propagation",
    )
    return _get_latest_entries(rules, *GRANTEE_KEY, "access_type")


def share_migration_plan(
    manifest: DataFrame, moves: DataFrame, drive_map: Mapping[str, str]
) -> DataFrame:
    """Return the shares to create on each target host, with the ACL entries to apply.

    Includes all share-level entries and the resolved folder rules. A share without entries still
    produces one row.
    """
    migrating_shares = skew_join(
        manifest.withColumn("source_host", fold("host_name")), moves, ["source_host"]
    )
    entries = flatten_permissions(migrating_shares, keep_empty_shares=True)
    share_entry_key = when(col("acl_layer") != FILE_LAYER, col("ordinal"))
    resolved = _get_latest_entries(
        entries, *SHARE_KEY, fold("account_name"), "access_type", share_entry_key
    )
    return resolved.select(
        *SHARE_KEY,
        "target_host",
        remap_path("share_path", drive_map).alias("target_path"),
        "share_description",
        *ENTRY_COLUMNS,
    )


def remap_permissions(entries: DataFrame, moves: DataFrame) -> DataFrame:
    """Return every ACL entry with its post-migration host and account names."""
    normalized = entries.select("ordinal", *case_fold_columns(*GRANTEE_KEY)).distinct()
    with_targets = skew_join(
        normalized.withColumnRenamed("host_name", "source_host"),
        moves,
        ["source_host"],
        "left",
    ).withColumn("target_host", coalesce("target_host", "source_host"))
    return with_targets.withColumn("new_name", remap_account("account_name")).select(
        "ordinal",
        "source_host",
        "target_host",
        "share_name",
        col("new_name").alias("account_name"),
        (col("new_name") != col("account_name")).alias("account_changed"),
    )


def stranded_permissions(entries: DataFrame, moves: DataFrame) -> DataFrame:
    """Find entries on other hosts that reference a migrating host's accounts, with the new names.

    :func:`remap_permissions` only renames accounts local to the entry's host, so these entries
    would still reference the old host after migration.
    """
    cross_host_entries = (
        entries.select("ordinal", *case_fold_columns(*GRANTEE_KEY), "acl_layer")
        .withColumn("source_host", substring_index("account_name", "\\", 1))
        .filter(
            col("account_name").contains("\\")
            & (col("source_host") != col("host_name"))
        )
    )
    new_name = remap_account("account_name").alias("new_account_name")
    stale_entries = skew_join(cross_host_entries, moves, ["source_host"])
    return stale_entries.select(
        "ordinal", *SHARE_KEY, "acl_layer", "account_name", new_name
    ).distinct()


def share_name_conflicts(shares: DataFrame, moves: DataFrame) -> DataFrame:
    """Find share names from different hosts that would collide on a target host after migration.

    ``is_on_target`` is true when one of the shares is already on the target and is not migrating.
    """
    normalized = filter_visible_shares(shares).select(
        fold("host_name").alias("source_host"), *case_fold_columns("share_name")
    )
    return (
        skew_join(normalized.distinct(), moves, ["source_host"], "left")
        .withColumn("stays", isnull("target_host"))
        .groupBy(
            coalesce("target_host", "source_host").alias("target_host"), "share_name"
        )
        .agg(count("*").alias("claims"), bool_or("stays").alias("is_on_target"))
        .filter(col("claims") > 1)
    )


def orphaned_permissions(entries: DataFrame, principals: DataFrame) -> DataFrame:
    """Find ACL entries for local accounts that are ``missing`` or ``disabled`` on that host."""
    normalized = entries.select(
        "ordinal", *case_fold_columns(*GRANTEE_KEY), "acl_layer"
    )
    local_entries = normalized.filter(
        col("account_name").startswith(account_prefix("host_name"))
    )
    account_name = concat(account_prefix(fold("host_name")), fold("principal_name"))
    is_migratable = is_kind(GROUP) | col("is_enabled").eqNullSafe(True)
    accounts = (
        principals.filter(is_kind(LOCAL_USER, GROUP))
        .groupBy(*case_fold_columns("host_name"), account_name.alias("account_name"))
        .agg(bool_or(is_migratable).alias("would_move"))
    )
    problem = when(isnull("would_move"), "missing").when(~col("would_move"), "disabled")
    return (
        skew_join(local_entries, accounts, ["host_name", "account_name"], "left")
        .select(
            "ordinal", *SHARE_KEY, "acl_layer", "account_name", problem.alias("problem")
        )
        .filter(isnotnull("problem"))
        .distinct()
    )


def _get_latest_entries(entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the highest-ordinal entry per key. Each task shuffles only its local top entries."""
    window = Window.partitionBy(*keys).orderBy(desc("ordinal"))
    ranked = entries.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")
