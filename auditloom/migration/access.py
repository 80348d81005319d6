"""Compute effective share and folder permissions after expanding groups and applying denies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    element_at,
    lit,
    max_by,
    nullif,
    when,
)

from auditloom.functions.names import case_fold_columns
from auditloom.functions.rights import (
    has_unknown_rights,
    rights_level,
    rights_mask,
    rights_names,
)
from auditloom.migration.groups import GroupDirectory
from auditloom.migration.manifest import FILE_LAYER, SHARE_LAYER, filter_visible_shares
from auditloom.migration.permissions import GRANTEE_KEY, SHARE_KEY
from auditloom.operators.joins import skew_join

# Share-level rights, ordered from least to most permissive.
SHARE_RIGHTS = ("Read", "Change", "Full")


def effective_share_access(
    shares: DataFrame, entries: DataFrame, directory: GroupDirectory
) -> DataFrame:
    """Compute each account's access to each visible share, including through nested groups.

    Any deny sets the access level to ``None``; otherwise the most permissive right applies. ACL
    entries are aggregated per grantee before groups are expanded.
    """
    levels = lit([*SHARE_RIGHTS, "None"])
    level = when(_is_deny(), "None").otherwise(col("rights"))
    grants = (
        entries.filter(
            (col("acl_layer") == SHARE_LAYER) & col("rights").isin(*SHARE_RIGHTS)
        )
        .groupBy(*case_fold_columns(*GRANTEE_KEY))
        .agg(
            F.max(array_position(levels, level)).cast("int").alias("precedence"),
            count_distinct("ordinal").alias("entry_count"),
        )
    )
    return (
        directory.pass_on(_filter_to_visible_shares(grants, shares))
        .groupBy(*GRANTEE_KEY)
        .agg(
            element_at(levels, F.max("precedence")).alias("access_level"),
            F.sum("entry_count").alias("entry_count"),
        )
    )


def effective_folder_access(
    shares: DataFrame, entries: DataFrame, directory: GroupDirectory
) -> DataFrame:
    """Compute each account's folder rights for each visible share, including through nested groups.

    Rights are combined across all ACL entries that apply to the account, and a deny removes only
    the rights it lists. Inherit-only entries are ignored, as they apply only to folder contents.

    To avoid overstating access, denying an unknown right removes all rights, and allowing one
    grants nothing. ``has_unknown_rights`` flags the accounts affected by such entries.
    """
    is_inherit_only = coalesce(col("propagation").contains("InheritOnly"), lit(False))
    any_unknown = bool_or("has_unknown_rights").alias("has_unknown_rights")
    mask = col("mask")
    deny_mask = when(col("has_unknown_rights"), ~0).otherwise(mask)
    grants = (
        _get_folder_rules(entries.filter(~is_inherit_only))
        .groupBy(*GRANTEE_KEY)
        .agg(
            bit_or(when(_is_deny(), 0).otherwise(mask)).alias("allowed"),
            bit_or(when(_is_deny(), deny_mask).otherwise(0)).alias("denied"),
            any_unknown,
        )
    )
    return (
        directory.pass_on(_filter_to_visible_shares(grants, shares))
        .groupBy(*GRANTEE_KEY)
        .agg(
            _clear_bits(bit_or("allowed"), bit_or("denied")).alias("rights_mask"),
            any_unknown,
        )
        .withColumn("access_level", rights_level("rights_mask"))
        .select(*GRANTEE_KEY, "rights_mask", "access_level", "has_unknown_rights")
    )


def folder_rights_lost(
    shares: DataFrame, entries: DataFrame, moves: DataFrame
) -> DataFrame:
    """Find the folder rights that the share migration plan would not preserve on the target.

    On the source, an account's ACL entries are cumulative. The plan keeps only its last allow and
    last deny, so rights listed only in earlier entries are no longer allowed or no longer denied.
    Unrecognized rights in earlier entries are reported as ``Unknown``.
    """
    lost_mask = _clear_bits(bit_or("mask"), max_by("mask", "ordinal"))
    loses_unknown = F.min(when(col("has_unknown_rights"), col("ordinal"))) < F.max(
        "ordinal"
    )
    lost_names = nullif(rights_names(lost_mask), lit("")), when(
        loses_unknown, "Unknown"
    )
    losses = (
        _get_folder_rules(entries)
        .groupBy(*GRANTEE_KEY, "access_type")
        .agg(concat_ws(", ", *lost_names).alias("lost_rights"))
        .filter(col("lost_rights") != "")
    )
    targets = moves.withColumnRenamed("source_host", "host_name")
    return skew_join(
        _filter_to_visible_shares(losses, shares), targets, ["host_name"]
    ).select(*GRANTEE_KEY, "access_type", "target_host", "lost_rights")


def _get_folder_rules(entries: DataFrame) -> DataFrame:
    return entries.filter(col("acl_layer") == FILE_LAYER).select(
        *case_fold_columns(*GRANTEE_KEY),
        "access_type",
        "ordinal",
        rights_mask("rights").alias("mask"),
        has_unknown_rights("rights").alias("has_unknown_rights"),
    )


def _filter_to_visible_shares(df: DataFrame, shares: DataFrame) -> DataFrame:
    visible_keys = (
        filter_visible_shares(shares).select(*case_fold_columns(*SHARE_KEY)).distinct()
    )
    return skew_join(df, visible_keys, SHARE_KEY, "left_semi")


def _is_deny() -> Column:
    return col("access_type") == "Deny"


def _clear_bits(mask: Column, bits: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(bits))
