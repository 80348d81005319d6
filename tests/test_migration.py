"""Tests for account, share and permission migration planning and audit store relocation."""

from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from auditloom.collection.store import AuditStore
from auditloom.migration import (
    access,
    accounts,
    dependencies,
    hosts,
    jobs,
    manifest,
    permissions,
)
from auditloom.migration.groups import GroupDirectory
from auditloom.plain_sql import load_sql_query
from auditloom.sources.scratch import Scratch
from auditloom.sources.tables import Tables
from tests.builders import (
    INFRASTRUCTURE_SETTINGS,
    make_acl_entry,
    event,
    make_df,
    group,
    hour,
    make_principal,
    make_share,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal


def build_host_moves(spark, *host_pairs):
    return hosts.get_host_moves(make_df(spark, "host_map", host_pairs))


def test_member_can_be_classified_as_both_domain_and_local(spark):
    principals = [group("g", "CORP\\a", "HOST1\\b", "NT SERVICE\\c", "corpx", None)]
    classified_df = accounts.classify_memberships(
        make_df(spark, "host_principals", principals), "CORP"
    )
    assert_rows_equal(
        classified_df.select("member_name", "member_class"),
        [
            ("corp\\a", "domain"),
            ("host1\\b", "domain"),
            ("host1\\b", "local"),
            ("nt service\\c", "local"),
        ],
    )


def test_remap_permissions_renames_only_local_accounts_without_chaining_moves(spark):
    entries = [
        make_acl_entry(1, "HOST1\\a"),
        make_acl_entry(2, "HOST10\\a"),
        make_acl_entry(3, "x\\host1\\a"),
        make_acl_entry(4, "node1\\a"),
    ]
    remapped_df = permissions.remap_permissions(
        make_df(spark, "acl_entries", entries),
        build_host_moves(spark, ("Host1.old", "node1.new"), ("node1", "node2")),
    )
    assert_rows_equal(
        remapped_df.select("account_name", "account_changed"),
        [
            ("node1\\a", True),
            ("host10\\a", False),
            ("x\\host1\\a", False),
            ("node1\\a", False),
        ],
    )


def test_remap_path_swaps_only_leading_drive_letters(spark):
    paths_df = make_df(
        spark, "path string", zip(["e:\\a", "F:\\E:\\b", "D:\\E:", None])
    )
    swapped_df = paths_df.select(hosts.remap_path("path", {"E:": "F:", "f:": "E:"}))
    assert_rows_equal(swapped_df, zip(["F:\\a", "E:\\E:\\b", "D:\\E:", None]))


def test_account_plan_overwrites_previous_plan_and_reports_rejected_moves(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path / "data",
        host_principals=[
            make_principal("Deploy"),
            group("Admins", "HOST1\\deploy", "LAB\\x"),
        ],
        host_map=[("host1", "first")],
    )
    override_map_dir = write_tables(
        tmp_path / "map", host_map=[("host1", "second"), ("a.x", "A.y"), (None, "b")]
    )
    store_dir = str(tmp_path / "plans")
    jobs.account_migration_plan(spark, data_dir, store_dir=store_dir)
    jobs.account_migration_plan(
        spark,
        data_dir,
        store_dir=store_dir,
        host_map=override_map_dir,
        domain_prefix="LAB",
    )

    assert_rows_equal(
        spark.read.parquet(f"{store_dir}/account_migration_plan.parquet").drop(
            "source_host"
        ),
        [
            ("second", "local_user", None, "deploy"),
            ("second", "domain_member", "admins", "second\\deploy"),
            ("second", "local_member", "admins", "second\\deploy"),
            ("second", "domain_member", "admins", "lab\\x"),
        ],
    )
    rejected_df = spark.read.parquet(f"{store_dir}/rejected_moves.parquet")
    assert_rows_equal(
        rejected_df, [("a.x", "A.y", "same_host"), (None, "b", "missing_source")]
    )
    assert "2 planned moves are unusable" in caplog.text


def test_manifest_paginates_long_permission_lists_without_changing_results(
    spark, tmp_path, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    manifest.write_manifest(
        tables["file_shares"], tables["acl_entries"], tmp_path, page_size=2
    )
    paged_df = manifest.read_manifest(spark, tmp_path)
    merged_df = manifest.merge_manifest_pages(paged_df)
    max_page_size, max_list_size = (
        df.agg(F.max(size("file_permissions"))).first()[0]
        for df in (paged_df, merged_df)
    )
    assert max_page_size * 4 < max_list_size

    plan_df = permissions.share_migration_plan(
        paged_df, hosts.get_host_moves(tables["host_map"]), {"E:": "F:"}
    )
    results = {
        "share_manifest": merged_df,
        "flatten_permissions": jobs.flatten_permissions(
            spark, "unused", manifest_dir=tmp_path
        ),
        "share_migration_plan": plan_df,
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, load_sql_query("migration", name), awkward_dir)


def test_share_plan_uses_saved_manifest_without_source_tables(spark, tmp_path):
    inventory_dir = write_tables(
        tmp_path / "fleet", file_shares=[make_share()], acl_entries=[make_acl_entry(1)]
    )
    jobs.share_manifest(spark, inventory_dir, store_dir=str(tmp_path))
    host_map_dir = write_tables(tmp_path / "wave", host_map=[("host1", "node1")])
    plan_df = jobs.share_migration_plan(spark, host_map_dir, manifest_dir=str(tmp_path))
    assert_rows_equal(
        plan_df.select("target_host", "target_path", "ordinal"),
        [("node1", "F:\\data", 1)],
    )


def test_deny_propagates_through_cyclic_group_membership(spark):
    principals = [
        group("a", "host1\\b", "ann"),
        group("b", "HOST1\\A", "bob"),
        group("empty"),
    ]
    principals.append(group("c", "cy", "bob"))
    entries = [
        make_acl_entry(1, "host1\\a", access_type="Deny"),
        make_acl_entry(2, "host1\\c", rights="Change"),
        make_acl_entry(2, "host1\\c", rights="Change"),
        make_acl_entry(3, "CY"),
        make_acl_entry(4, "host1\\empty", rights="Full"),
    ]
    access_df = access.effective_share_access(
        make_df(spark, "file_shares", [make_share()]),
        make_df(spark, "acl_entries", entries),
        GroupDirectory(make_df(spark, "host_principals", principals)),
    )
    expected = [("ann", "None", 1), ("bob", "None", 2), ("cy", "Change", 2)]
    assert_rows_equal(access_df.drop("host_name", "share_name"), expected)


def test_folder_deny_removes_only_specified_rights(spark):
    entries = [
        make_acl_entry(1, "host1\\staff", "file", rights="Modify"),
        make_acl_entry(2, "Ann ", "file", rights="Write", access_type="Deny"),
        make_acl_entry(
            3, "bob", "file", rights="FullControl", propagation="InheritOnly"
        ),
        make_acl_entry(4, "cy", "file", rights="268435456", access_type="Deny"),
        make_acl_entry(5, "dee", "share", rights="Full"),
        make_acl_entry(6, "dee", "file", share_name="removed"),
    ]
    principals = [
        group("staff", "ann", "host1\\temps"),
        group("temps", "bob", "cy", None),
    ]
    access_df = access.effective_folder_access(
        make_df(spark, "file_shares", [make_share()]),
        make_df(spark, "acl_entries", entries),
        GroupDirectory(make_df(spark, "host_principals", principals)),
    )
    expected = [("ann", "ReadAndExecute"), ("bob", "Modify"), ("cy", "None")]
    assert_rows_equal(access_df.select("account_name", "access_level"), expected)


def test_rights_are_lost_only_when_last_acl_entry_is_more_restrictive(spark):
    grants = [
        ("ann", "Modify"),
        ("ANN", "Read, Write"),
        ("bob", "Read"),
        ("bob", "Modify"),
    ]
    entries = [
        make_acl_entry(n, name, "file", rights=rights)
        for n, (name, rights) in enumerate(grants)
    ]
    lost_rights_df = access.folder_rights_lost(
        make_df(spark, "file_shares", [make_share()]),
        make_df(spark, "acl_entries", entries),
        build_host_moves(spark, ("host1", "node1")),
    )
    assert_rows_equal(
        lost_rights_df,
        [("host1", "data", "ann", "Allow", "node1", "ExecuteFile, Delete")],
    )


def test_relocation_resets_target_and_leaves_source_unchanged(spark, tmp_path):
    events = [
        event(batch_id=7, host_name=host, source_seq=n)
        for n, host in enumerate(["db01", "NEW"])
    ]
    settings = [*INFRASTRUCTURE_SETTINGS, ("sqlinstancename", "older")]
    source_dir = write_tables(
        tmp_path / "old", trace_events=events, audit_settings=settings
    )
    AuditStore(spark, source_dir).collect(
        make_df(spark, "trace_events", [event("2020-01-01")])
    )
    source_paths_before = set(Path(source_dir).rglob("*"))
    target_dir = write_tables(
        tmp_path / "new",
        stored_summary=[hour("2021-01-01")],
        audit_settings=[("x", "y")],
    )

    summary_df = jobs.relocate_audit_store(
        spark, source_dir, target_dir=target_dir, instance_name="New", trace_path="T:"
    )
    assert_rows_equal(summary_df, [hour(host_name="db01").values()])
    assert_rows_equal(
        Tables(spark, target_dir)["audit_settings"],
        [
            ("MonitoringServer", "mon01"),
            ("SQLInstanceName", "New"),
            ("Transaction_Audit_path", "T:"),
        ],
    )
    assert_rows_equal(
        AuditStore(spark, target_dir).audit.read().select("id", "batch_id"),
        [(1, 1), (2, 1)],
    )
    assert set(Path(source_dir).rglob("*")) == source_paths_before

    with pytest.raises(ValueError, match="apart from the source"):
        jobs.relocate_audit_store(spark, source_dir, target_dir=source_dir)


def test_database_affinity_counts_high_fan_out_host_once_per_pair(spark):
    databases = [f"db{number:03d}" for number in range(70)]
    rows = [
        hour(database_name=name, host_name=host)
        for name in databases
        for host in ("a", "b")
    ]
    rows.append(hour(database_name=databases[0], host_name="c"))
    assert_rows_equal(
        dependencies.compute_database_affinity(make_df(spark, "stored_summary", rows)),
        [
            (a, b, 2, 2 / 3 if a == databases[0] else 1.0)
            for a, b in combinations(databases, 2)
        ],
    )


@pytest.fixture
def scratch_sizes(monkeypatch):
    """Record the row count of each intermediate table written during the test."""
    row_counts, original_write = [], Scratch.table

    def write_and_count(*args, **kwargs):
        df = original_write(*args, **kwargs)
        row_counts.append(
            sum(
                pq.read_metadata(urlparse(uri).path).num_rows for uri in df.inputFiles()
            )
        )
        return df

    monkeypatch.setattr(Scratch, "table", write_and_count)
    return row_counts


def build_nested_groups(spark, length, *innermost_members):
    groups = [group(f"g{n}", f"host1\\g{n + 1}") for n in range(length)]
    groups.append(group(f"g{length}", *innermost_members))
    return GroupDirectory(make_df(spark, "host_principals", groups))


def test_grant_propagation_through_deeply_nested_groups_uses_linear_space(
    spark, scratch_sizes
):
    grants_df = make_df(spark, "account_name string", [("host1\\g0",)])
    assert_rows_equal(
        build_nested_groups(spark, 20_000, "ann").pass_on(grants_df), [("ann",)]
    )
    assert max(scratch_sizes) <= 20_001 and len(scratch_sizes) < 80


def test_long_group_cycle_is_detected_in_linear_space(spark, scratch_sizes):
    cycles_df = build_nested_groups(spark, 299, "host1\\g100").cycles()
    assert_rows_equal(
        cycles_df, [(f"host1\\g{n}", "host1\\g100", 200) for n in range(100, 300)]
    )
    assert max(scratch_sizes) <= 300


def test_deny_is_case_insensitive_and_unknown_deny_removes_all_rights(spark):
    denied_rights = {"ann": "fullcontrol", "bob": "GenericWrite", "cy": "Teleport"}
    entries = [
        make_acl_entry(n, name, "file", rights="MODIFY")
        for n, name in enumerate([*denied_rights, "dee"])
    ]
    entries += [
        make_acl_entry(10 + n, name, "file", rights=rights, access_type="Deny")
        for n, (name, rights) in enumerate(denied_rights.items())
    ]
    entries.append(make_acl_entry(-1, "dee", "file", rights="Teleport"))
    tables = make_df(spark, "file_shares", [make_share()]), make_df(
        spark, "acl_entries", entries
    )
    access_df = access.effective_folder_access(*tables, build_nested_groups(spark, 0))
    assert_rows_equal(
        access_df.select("account_name", "access_level", "has_unknown_rights"),
        [("ann", "None", False), ("bob", "Special", False), ("cy", "None", True)]
        + [("dee", "Modify", True)],
    )
    lost_rights_df = access.folder_rights_lost(
        *tables, build_host_moves(spark, ("host1", "node1"))
    )
    assert_rows_equal(
        lost_rights_df.select("account_name", "lost_rights"), [("dee", "Unknown")]
    )
