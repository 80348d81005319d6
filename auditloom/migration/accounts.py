"""Identify the users, logins and group memberships to migrate with each host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, isnotnull, lit, when

from auditloom.functions.names import fold, fold_text, case_fold_columns
from auditloom.migration.hosts import remap_account
from auditloom.operators.joins import skew_join

LOCAL_USER = "local_user"
DB_LOGIN = "db_login"
GROUP = "group"

# Name prefixes of built-in OS accounts, for logins and for group members.
_BUILT_IN_LOGIN_PREFIX = "nt "
_BUILT_IN_MEMBER_PREFIX = "nt"


def is_kind(*kinds: str) -> Column:
    """Check whether ``principal_kind`` is one of the given kinds."""
    return col("principal_kind").isin(*kinds)


def active_principals(principals: DataFrame) -> DataFrame:
    """Return enabled local users and enabled database logins, excluding built-in logins.

    A host inventoried twice may have conflicting rows; a principal is kept if any row qualifies.
    """
    return _filter_active_principals(principals).distinct()


def get_direct_members(principals: DataFrame) -> DataFrame:
    """Explode groups into (``host_name``, ``group_name``, ``member_name``), keeping duplicates."""
    return (
        principals.filter(is_kind(GROUP))
        .select(
            *case_fold_columns("host_name"),
            fold("principal_name").alias("group_name"),
            explode("member_names").alias("member_name"),
        )
        .filter(isnotnull("member_name"))
        .withColumn("member_name", fold("member_name"))
    )


def classify_memberships(principals: DataFrame, domain_prefix: str) -> DataFrame:
    """Label each group's direct members with a ``member_class`` of ``domain`` or ``local``.

    A member is a domain account if its name is qualified and not built in, and a local account if
    it lacks the domain prefix. The conditions overlap, so a member may match both or neither.
    """
    return _classify_members(principals, domain_prefix).distinct()


def build_account_migration_plan(
    principals: DataFrame, moves: DataFrame, domain_prefix: str
) -> DataFrame:
    """List the accounts and memberships to create on each target, remapping host-local accounts."""
    accounts = _filter_active_principals(principals).select(
        col("host_name").alias("source_host"),
        col("principal_kind").alias("item_kind"),
        lit(None).cast("string").alias("group_name"),
        col("principal_name").alias("account_name"),
    )
    memberships = _classify_members(principals, domain_prefix).select(
        col("host_name").alias("source_host"),
        concat("member_class", lit("_member")).alias("item_kind"),
        "group_name",
        col("member_name").alias("account_name"),
    )
    return (
        skew_join(accounts.unionByName(memberships), moves, ["source_host"])
        .withColumn("account_name", remap_account("account_name"))
        .select("source_host", "target_host", "item_kind", "group_name", "account_name")
        .distinct()
    )


def _filter_active_principals(principals: DataFrame) -> DataFrame:
    name = fold("principal_name")
    is_built_in = col("is_system").eqNullSafe(True) | name.startswith(
        _BUILT_IN_LOGIN_PREFIX
    )
    is_active = col("is_enabled") & (
        is_kind(LOCAL_USER) | (is_kind(DB_LOGIN) & ~is_built_in)
    )
    return principals.filter(is_active).select(
        *case_fold_columns("host_name"), "principal_kind", name.alias("principal_name")
    )


def _classify_members(principals: DataFrame, domain_prefix: str) -> DataFrame:
    member = col("member_name")
    classes = array(
        when(
            member.contains("\\") & ~member.startswith(_BUILT_IN_MEMBER_PREFIX),
            "domain",
        ),
        when(~member.startswith(fold_text(domain_prefix)), "local"),
    )
    classified = get_direct_members(principals).withColumn(
        "member_class", explode(classes)
    )
    return classified.filter(isnotnull("member_class"))
