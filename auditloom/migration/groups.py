"""Nested group membership resolution across hosts and the domain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, isnotnull, lit

from auditloom.functions.names import account_prefix, fold
from auditloom.migration.accounts import GROUP, get_direct_members, is_kind
from auditloom.operators.graphs import (
    find_reachable_nodes,
    shortest_paths,
    strongly_connected_components,
)
from auditloom.operators.joins import fan_out_join, skew_join
from auditloom.sources.scratch import Scratch

_MEMBERSHIP_COLUMNS = ("group_name", "member_name")


class GroupDirectory:
    """Membership graph of all groups in the fleet, each identified as ``host\\group``.

    Nesting is resolved on demand and supports cycles and arbitrary depth. Only group-to-group edges
    are traversed. Accounts far outnumber groups, so they are added afterwards in a single join.
    """

    def __init__(self, principals: DataFrame):
        self._scratch = Scratch(principals.sparkSession)
        qualified_name = concat(
            account_prefix(fold("host_name")), fold("principal_name")
        )
        self._names = (
            principals.filter(is_kind(GROUP))
            .select(qualified_name.alias("name"))
            .distinct()
        )

        direct_members = get_direct_members(principals).select(
            concat(account_prefix("host_name"), "group_name").alias("group_name"),
            "member_name",
        )
        members = self._scratch.table(
            self._mark_groups(direct_members.distinct(), "member_name")
        )
        self._nesting = (
            members.filter("is_group")
            .select(*_MEMBERSHIP_COLUMNS)
            .toDF("source", "target")
        )
        self._direct_accounts = members.filter(~col("is_group")).select(
            *_MEMBERSHIP_COLUMNS
        )

    def members(self) -> DataFrame:
        """Return each group's transitive subgroups and accounts, with their minimum ``depth``."""
        subgroups = shortest_paths(self._nesting, self._scratch).toDF(
            *_MEMBERSHIP_COLUMNS, "depth"
        )
        accounts = (
            self._accounts_in(subgroups)
            .withColumn("depth", col("depth") + 1)
            .unionByName(self._direct_accounts.withColumn("depth", lit(1)))
            .groupBy(*_MEMBERSHIP_COLUMNS)
            .agg(F.min("depth").alias("depth"), lit(False).alias("is_group"))
        )
        return subgroups.withColumn("is_group", lit(True)).unionByName(accounts)

    def cycles(self) -> DataFrame:
        """Return the groups in membership cycles, with each cycle's minimum group name and size.

        A group that is a member of itself and belongs to no larger cycle forms a cycle of size 1.
        """
        components = strongly_connected_components(self._nesting, self._scratch).toDF(
            "group_name", "leader"
        )
        self_loops = self._nesting.filter(col("source") == col("target")).select(
            "source"
        )
        root_candidates = (
            components.select("leader").union(self_loops).withColumn("none", lit(None))
        )
        members = components.union(root_candidates).groupBy("group_name")
        members = members.agg(coalesce(F.max("leader"), "group_name").alias("leader"))
        cycle_stats = members.groupBy("leader").agg(
            F.min("group_name").alias("cycle_name"), count("*").alias("cycle_groups")
        )
        return skew_join(members, cycle_stats, ["leader"]).drop("leader")

    def pass_on(self, grants: DataFrame) -> DataFrame:
        """Expand each grant whose ``account_name`` is a group into one row per member account.

        Only groups referenced in ``grants`` are expanded.
        """
        flagged = self._scratch.table(self._mark_groups(grants, "account_name"))
        group_grants = flagged.filter("is_group").withColumnRenamed(
            "account_name", "group_name"
        )
        start_nodes = group_grants.select(col("group_name").alias("source"))
        reachable = find_reachable_nodes(
            self._nesting, start_nodes, self._scratch
        ).toDF(*_MEMBERSHIP_COLUMNS)
        accounts = (
            self._accounts_in(reachable).distinct().toDF("group_name", "account_name")
        )
        inherited = fan_out_join(
            group_grants, self._scratch.table(accounts), "group_name"
        )
        direct = flagged.filter(~col("is_group"))
        return inherited.select(grants.columns).unionByName(
            direct.select(grants.columns)
        )

    def _mark_groups(self, df: DataFrame, column: str) -> DataFrame:
        """Add an ``is_group`` flag, true when the case-folded name in ``column`` is a known group."""
        groups = self._names.select(
            col("name").alias(column), lit(True).alias("is_group")
        )
        joined = skew_join(df, groups, [column], "left")
        return joined.withColumn("is_group", isnotnull("is_group"))

    def _accounts_in(self, subgroups: DataFrame) -> DataFrame:
        """Expand each subgroup in ``member_name`` into its direct member accounts."""
        return fan_out_join(
            subgroups.withColumnRenamed("member_name", "subgroup"),
            self._direct_accounts.withColumnRenamed("group_name", "subgroup"),
            "subgroup",
        ).select(subgroups.columns)
