"""Test jobs on small datasets against hand-calculated expected results."""

import re
from datetime import date

import pytest

from auditloom.cli import discover_jobs
from tests.builders import (
    INFRASTRUCTURE_SETTINGS,
    at,
    make_acl_entry,
    event,
    group,
    hour,
    make_principal,
    make_share,
    make_query_stats,
    write_tables,
)
from tests.compare import assert_rows_equal, physical_plan

PATH = ("sales", "web1", "ann", "shop")
SECOND = 1_000_000


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        data_dir = write_tables(
            tmp_path / name, **{"audit_settings": INFRASTRUCTURE_SETTINGS, **tables}
        )
        return discover_jobs()[name](spark, data_dir)

    return run_job


def test_ignore_rule_coverage(run):
    rules = [("IgnoreLogin", "a%"), ("IgnoreLogin", "a%"), ("IgnoreLogin", "[a-b]o_ ")]
    rules += [
        ("IgnoreHost", "WEB2"),
        ("IgnoreDatabase", "s%"),
        ("IgnoreApplication", "[shop"),
    ]
    summary = [
        hour(hits=1),
        hour(hits=2, host_name="web2"),
        hour(hits=4, login_name="BOB"),
    ]
    assert_rows_equal(
        run("ignore_rule_coverage", audit_settings=rules, stored_summary=summary),
        [
            ("IgnoreLogin", "a%", 2, 3, 1),
            ("IgnoreLogin", "[a-b]o_ ", 1, 4, 1),
            ("IgnoreHost", "WEB2", 1, 2, 0),
            ("IgnoreDatabase", "s%", 0, 0, 0),
            ("IgnoreApplication", "[shop", 0, 0, 0),
        ],
    )


def test_thousands_of_ignore_patterns_compile_to_one_regex_per_list(run):
    rules = [
        *INFRASTRUCTURE_SETTINGS,
        *(("IgnoreLogin", f"%job{n}[a-c]") for n in range(2000)),
    ]
    summary = [
        hour(login_name=name) for name in ("a\\job1999b", "a\\job1999d", "job2000a")
    ]
    report = run("access_report", audit_settings=rules, stored_summary=summary)
    assert physical_plan(report).count("RLIKE") == 2
    assert_rows_equal(report.select("login_name"), [("a\\job1999d",), ("job2000a",)])
    coverage = run("ignore_rule_coverage", audit_settings=rules, stored_summary=summary)
    assert_rows_equal(
        coverage.filter("matched_rows > 0"), [("IgnoreLogin", "%job1999[a-c]", 1, 1, 1)]
    )


def test_transaction_summary_all_hosts(run):
    latest_events = [
        event("10:59", host_name="MON01"),
        event(host_name="mon01 "),
        event(login_name=None),
    ]
    trace = [
        event(batch_id=0),
        *latest_events,
        event(login_name=""),
        event(database_id=4),
    ]
    assert_rows_equal(
        run("transaction_summary_all_hosts", trace_events=trace),
        [
            (at("10:00"), "sales", "mon01", "ann", "shop", 2),
            (at("10:00"), "sales", "web1", None, "shop", 1),
            (at("10:00"), "sales", "web1", "", "shop", 1),
        ],
    )


def test_all_database_trends(run):
    catalog = [(4, "msdb", 0), (5, "Sales", 0), (6, "Never", 0), (7, "Old", 0)]
    summary = [
        hour("2024-01-10 00:00", 1),
        hour("2024-01-10 23:00", 2),
        hour("2025-01-10", 4),
    ]
    summary += [
        hour("2025-01-10 01:00", 8),
        hour("2024-01-09 23:00", database_name="old"),
    ]
    assert_rows_equal(
        run("all_database_trends", db_catalog=catalog, stored_summary=summary),
        [
            ("Sales", date(2024, 1, 10), 3),
            ("Sales", date(2025, 1, 10), 4),
            ("Never", None, None),
        ],
    )


def test_uncatalogued_databases(run):
    catalog = [(5, "SALES ", 6), (6, "x" * 60, 0)]
    summary = [
        hour(),
        hour(database_name="x" * 50),
        hour("2020-01-01", 2, database_name="Salés"),
    ]
    summary += [hour("11:00", 3, database_name="salés", login_name="")]
    assert_rows_equal(
        run("uncatalogued_databases", db_catalog=catalog, stored_summary=summary),
        [("salés", at("2020-01-01"), at("11:00"), 5, 2)],
    )


def test_monthly_usage_totals(run):
    summary = [hour(hits=1), hour(hits=2, application_name="", login_name="ANN")]
    summary += [
        hour("2020-02-29", 4, login_name="bob"),
        hour(hits=8, host_name="mon01"),
    ]
    current_month = date(2025, 1, 1)
    earlier_month = date(2020, 2, 1)
    assert_rows_equal(
        run("monthly_usage_totals", stored_summary=summary),
        [
            ("application", current_month, "sales", "shop", 1, 1),
            ("application", current_month, "sales", "", 2, 1),
            ("application", earlier_month, "sales", "shop", 4, 1),
            ("database", current_month, "sales", None, 3, 1),
            ("database", earlier_month, "sales", None, 4, 1),
            ("month", current_month, None, None, 3, 1),
            ("month", earlier_month, None, None, 4, 1),
            ("all", None, None, None, 7, 2),
        ],
    )


def test_usage_spikes(run):
    cases = {
        "spike": (29, 10),
        "mild": (29, 9),
        "young": (28, 99),
        "no baseline": (30, 99),
    }
    summary = [hour("2024-01-01", 56, database_name=name) for name in cases]
    summary += [
        hour(f"2024-01-{day}", hits, database_name=name)
        for name, (day, hits) in cases.items()
    ]
    spikes = run("usage_spikes", stored_summary=summary)
    assert_rows_equal(spikes, [("spike", date(2024, 1, 29), 10, 56, 5.0)])


def test_database_growth_forecast(run):
    # 366 * 367 / 6 hits on only the first or last day give a regression slope of -1 or +1 per day.
    summary = [
        hour("2024-12-31", 22387),
        hour("2024-01-01", 22387, database_name="fading"),
        hour(),
    ]
    assert_rows_equal(
        run("database_growth_forecast", stored_summary=summary),
        [("sales", 1, 1.0, -364 / 3, 1001 / 3), ("fading", 1, -1.0, 731 / 3, 0.0)],
    )


def test_shared_logins(run):
    hosts_by_hour = {
        "08:00": "abc",
        "09:00": "bcd",
        "10:00": "ab",
        "11:00": ["a", "A ", "", "mon01"],
    }
    summary = [
        hour(time, host_name=host)
        for time in hosts_by_hour
        for host in hosts_by_hour[time]
    ]
    summary += [hour(host_name=host, login_name="") for host in "ab"]
    shared_logins = run("shared_logins", stored_summary=summary)
    assert_rows_equal(shared_logins, [("ann", 3, 3, at("08:00"), at("10:00"))])


def test_new_access_paths(run):
    trace = [event(), event("10:20", host_name="new"), event("10:10", host_name="NEW")]
    trace.append(event(login_name=None))
    assert_rows_equal(
        run(
            "new_access_paths",
            trace_events=trace,
            stored_summary=[hour(login_name="Ann")],
        ),
        [
            ("sales", "new", "ann", "shop", at("10:10"), 2, True),
            ("sales", "web1", "", "shop", at("10:00"), 1, False),
        ],
    )


def test_lapsed_access_paths_uses_full_history(run):
    inactive_for_14_months = [hour(f"2023-11-{day:02}") for day in range(6, 11)]
    days = ["2023-10-02", *(f"2024-10-{day:02}" for day in range(1, 6))]
    annual_activity = [hour(day, login_name="auditor") for day in days]
    lapsed_paths = run(
        "lapsed_access_paths", stored_summary=inactive_for_14_months + annual_activity
    )
    assert_rows_equal(lapsed_paths, [(*PATH, 5, date(2023, 11, 10), 1, 427)])


def test_dormant_logins(run):
    long_name = "corp\\" + "x" * 40
    logins = [
        make_principal(name, "db_login")
        for name in ("Ann", "bob", "cy", "NT SERVICE", long_name)
    ]
    logins += [
        make_principal("off", "db_login", is_enabled=False),
        make_principal("local"),
    ]
    summary = [hour("2024-01-10 00:00"), hour("2024-01-10 01:00", login_name="bob")]
    summary.append(hour(login_name="x" * 40))
    assert_rows_equal(
        run("dormant_logins", host_principals=logins, stored_summary=summary),
        [("host1", "ann", at("2024-01-10")), ("host1", "cy", None)],
    )


def test_disabled_login_activity(run):
    flags = [
        ("ANN", False),
        ("ann", False),
        ("ann", None),
        ("bob", False),
        ("bob", True),
    ]
    logins = [
        make_principal(name, "db_login", is_enabled=flag)
        for name, flag in [*flags, ("cy", None)]
    ]
    trace = [
        event("09:00"),
        *(event(login_name=name) for name in ("ann", "bob", "cy", None)),
    ]
    assert_rows_equal(
        run("disabled_login_activity", host_principals=logins, trace_events=trace),
        [("ann", "sales", "web1", 2, at("09:00"), at("10:00"))],
    )


def test_import_trace_replace(run):
    trace = [event(batch_id=0), *[event("11:00", host_name="WEB1 ")] * 2, event(None)]
    trace.append(event(source_seq=9, database_name="d" * 51))
    assert_rows_equal(
        run("import_trace_replace", trace_events=trace),
        [
            (1, "web1", "shop", "ann", at("10:00"), "d" * 50, 7),
            (2, "WEB1 ", "shop", "ann", at("11:00"), "sales", 7),
            (3, "WEB1 ", "shop", "ann", at("11:00"), "sales", 7),
        ],
    )


def test_distinct_summary_rows(run):
    trace = [event(host_name="h" * 30 + suffix) for suffix in "abcc"]
    trace += [event(application_name=None), event(application_name="")]
    assert_rows_equal(
        run("distinct_summary_rows", trace_events=trace).drop(
            "date_hour", "database_name"
        ),
        [
            ("h" * 30, "ann", "shop", 1),
            ("h" * 30, "ann", "shop", 2),
            ("web1", "ann", "", 1),
        ],
    )


def test_summary_merge_changes(run):
    trace = [
        event(),
        event(),
        event("11:00"),
        event(batch_id=5),
        event("11:30", batch_id=5),
    ]
    changes = run(
        "summary_merge_changes", trace_events=trace, stored_summary=[hour(hits=10)]
    )
    assert_rows_equal(
        changes,
        [
            (1, at("10:00"), *PATH, "update", 10, 2, 12),
            (1, at("11:00"), *PATH, "insert", None, 1, 1),
            (5, at("10:00"), *PATH, "update", 12, 1, 13),
            (5, at("11:00"), *PATH, "update", 1, 1, 2),
        ],
    )


def test_import_counts(run):
    trace = [
        event(),
        event(),
        event(source_seq=2, host_name=""),
        event(None, source_seq=3),
    ]
    trace.append(event(None, source_seq=4, application_name="TRACER "))
    trace.append(
        event(source_seq=5, batch_id=2, database_id=None, application_name="Tracer")
    )
    counts = run("import_counts", trace_events=trace)
    assert_rows_equal(counts, [(1, 5, 0, 1, 1, 3, 1), (2, 1, 1, 0, 0, 0, 0)])


def test_summary_key_collisions(run):
    trace = [event(login_name=domain + "x" * 40) for domain in ("a", "b", "b")]
    trace += [
        event(application_name=None),
        event(application_name="", host_name="WEB1 "),
    ]
    assert_rows_equal(
        run("summary_key_collisions", trace_events=trace),
        [("login_name", "x" * 40, 2, 3), ("application_name", "", 2, 2)],
    )


def test_late_arrivals(run):
    batches = {
        1: ["10:30"],
        3: ["10:00", "09:59", "09:00", "05:10"],
        4: ["08:00"],
        7: ["12:00"],
    }
    trace = [
        event(time, batch_id=batch_id)
        for batch_id in batches
        for time in batches[batch_id]
    ]
    assert_rows_equal(
        run(
            "late_arrivals",
            trace_events=[*trace, event("23:00", batch_id=2, database_id=1)],
        ),
        [
            (1, 1, None, 0, 0, 0),
            (3, 4, at("10:00"), 3, 2, 5),
            (4, 1, at("10:00"), 1, 1, 2),
            (7, 1, at("10:00"), 0, 0, 0),
        ],
    )


def test_collection_gaps(run):
    summary = [
        hour(f"2024-03-{time}")
        for time in ("09 22:00", "10 00:00", "10 01:00", "10 04:00")
    ]
    assert_rows_equal(
        run("collection_gaps", stored_summary=summary),
        [
            (at("2024-03-09 23:00"), at("2024-03-09 23:00"), 1),
            (at("2024-03-10 02:00"), at("2024-03-10 03:00"), 2),
        ],
    )


def test_toxic_plan_callers_counts_each_event_once_without_shuffling_text(run):
    prefix = "x" * 1000
    texts = [
        (b"a", prefix + "1"),
        (b"b", prefix + "2"),
        (b"c", "slow"),
        (b"d", "fast"),
        (b"e", None),
    ]
    stats = [
        make_query_stats(slowest=5, sql_handle=handle)
        for handle in (b"a", b"b", b"c", b"e")
    ]
    stats += [
        make_query_stats(slowest=5, sql_handle=b"c", plan_handle=b"2"),
        make_query_stats(sql_handle=b"d"),
    ]
    trace = [
        event(text_data=text) for text in (prefix, prefix + "3", "SLOW", "fast", None)
    ]
    trace += [
        event("11:00", text_data="slow"),
        event(text_data="slow", login_name=None),
    ]
    callers = run(
        "toxic_plan_callers", query_stats=stats, sql_text=texts, trace_events=trace
    )
    assert_rows_equal(
        callers,
        [
            (*PATH, 3, 2, at("11:00")),
            ("sales", "web1", None, "shop", 1, 1, at("10:00")),
        ],
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput .*", physical_plan(callers, "formatted")
    )
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)


def test_plan_metrics(run):
    executed_plan = make_query_stats(
        3, 2 * SECOND, SECOND, 1000, min_elapsed_time=5, total_logical_reads=8
    )
    assert_rows_equal(
        run(
            "plan_metrics",
            query_stats=[executed_plan, make_query_stats(0, query_hash=None)],
        ),
        [
            ("0x01", "0xAA", 3, 2.0, 1.0, 5e-6, 0.666666, 0.001, 0.000333, 2),
            ("0x01", None, 0, 1e-6, 1e-6, 0.0, None, 1e-6, None, None),
        ],
    )


def test_running_plan_programs(run):
    programs = run(
        "running_plan_programs",
        exec_requests=[(1, b"\xab"), (1, b"\xab"), (2, None), (3, b"\x01")],
        exec_sessions=[(1, "WATCH_ER "), (2, "watch-er")],
        audit_settings=[("IgnoreProgram", "Watch_er")],
    )
    non_ignored_rows = [(2, None, "watch-er", False), (3, "0x01", None, False)]
    assert_rows_equal(programs, [(1, "0xAB", "WATCH_ER ", True)] * 2 + non_ignored_rows)


def test_toxicity_breakdown(run):
    stats = [make_query_stats(10, 109, 100, 100)] * 2 + [
        make_query_stats(10, 100, 99, 20),
        make_query_stats(0, 7, 9, 3),
    ]
    stats += [
        make_query_stats(3, 9 * SECOND, 4 * SECOND, 9 * SECOND),
        make_query_stats(0, 0, 30 * SECOND, 0),
    ]
    assert_rows_equal(
        run("toxicity_breakdown", query_stats=stats),
        [
            ("outlier", "max_5x_avg", 2, 1, 20, 218, 200),
            ("waiting", "max_5x_avg", 1, 1, 10, 100, 20),
            ("ok", "", 1, 1, 0, 7, 3),
            ("ok", "rare_3s", 1, 1, 3, 9 * SECOND, 9 * SECOND),
            ("very_slow", "max_10s", 1, 1, 0, 0, 0),
        ],
    )


def test_query_hash_workload(run):
    stats = [
        make_query_stats(cpu=1, slowest=7),
        make_query_stats(cpu=1, plan_handle=b"2"),
    ]
    stats += [
        make_query_stats(cpu=n, query_hash=h)
        for h, n in ((b"\x01", 2), (b"\xff", 6), (None, 90))
    ]
    assert_rows_equal(
        run("query_hash_workload", query_stats=stats),
        [
            ("0xFF", 1, 1, 6, 1, 1, 1, 0.6),
            ("0x01", 1, 1, 2, 1, 1, 2, 0.8),
            ("0xAA", 2, 2, 2, 2, 7, 3, 1.0),
        ],
    )


def test_validate_host_map(run):
    host_map = [
        ("A.old", "n1.new"),
        ("a", "N1"),
        ("a", None),
        (" ", "n1"),
        ("b.x", "B.y"),
    ]
    host_map += [("c", "n2"), ("c", "n3"), ("d", "n3")]
    assert_rows_equal(
        run("validate_host_map", host_map=host_map),
        [
            ("a", "n1", 2, "ok"),
            ("a", "", 1, "missing_target"),
            ("", "n1", 1, "missing_source"),
            ("b", "b", 1, "same_host"),
            ("c", "n2", 1, "several_targets"),
            ("c", "n3", 1, "several_targets"),
            ("d", "n3", 1, "shared_target"),
        ],
    )


def test_active_principals(run):
    principals = [
        make_principal("Ann"),
        make_principal("ann", is_enabled=False),
        make_principal("bob", is_enabled=None),
    ]
    principals += [
        make_principal("ntuser", "db_login", is_system=None),
        make_principal("NT Service", "db_login"),
    ]
    principals += [make_principal("sa", "db_login", is_system=True), group("staff")]
    assert_rows_equal(
        run("active_principals", host_principals=principals),
        [("host1", "local_user", "ann"), ("host1", "db_login", "ntuser")],
    )


def test_group_nesting_cycles(run):
    members = {"a": "bz", "b": "cb", "c": "a", "above": "a", "s": "s", "z": ""}
    groups = [
        group(name, *(f"HOST1\\{m}" for m in members[name]), "ann") for name in members
    ]
    assert_rows_equal(
        run("group_nesting_cycles", host_principals=groups),
        [(f"host1\\{name}", "host1\\a", 3) for name in "abc"]
        + [("host1\\s", "host1\\s", 1)],
    )


def test_final_file_rules(run):
    entries = [
        make_acl_entry(3, "Ann", "file"),
        make_acl_entry(1, "ann ", "file", rights="FullControl"),
    ] * 2
    entries += [
        make_acl_entry(2, "ann", "file", access_type="Deny", inheritance="None"),
        make_acl_entry(9, "ann"),
    ]
    assert_rows_equal(
        run("final_file_rules", acl_entries=entries),
        [
            ("host1", "data", "ann", "Allow", 3, "Read", None, None),
            ("host1", "data", "ann", "Deny", 2, "Read", "None", None),
        ],
    )


def test_finds_stale_cross_host_permissions(run):
    accounts = ["HOST2\\Ann", "host1\\ann", "host22\\ann", "host2", "corp\\ann"]
    entries = [
        make_acl_entry(ordinal, account) for ordinal, account in enumerate(accounts)
    ] * 2
    host_map = [("host1", "node1"), ("host2.old", "node2.new")]
    assert_rows_equal(
        run("stranded_permissions", acl_entries=entries, host_map=host_map),
        [(0, "host1", "data", "share", "host2\\ann", "node2\\ann")],
    )


def test_share_name_conflicts(run):
    names_by_host = {
        "a": ["Data", "logs", "c$"],
        "b": ["data", "c$"],
        "n": ["LOGS"],
        "x": ["logs"],
    }
    shares = [
        make_share(name, host_name=host)
        for host in names_by_host
        for name in names_by_host[host]
    ] * 2
    host_map = [("a", "n"), ("b", "n"), ("x", "a")]
    assert_rows_equal(
        run("share_name_conflicts", file_shares=shares, host_map=host_map),
        [("n", "data", 2, False), ("n", "logs", 2, True)],
    )


def test_orphaned_permissions(run):
    names = ["ann", "bob", "staff", "login"]
    entries = [
        make_acl_entry(n, f"HOST1\\{name}") for n, name in enumerate(names)
    ] * 2 + [make_acl_entry(9)]
    principals = [
        make_principal("ann"),
        make_principal("bob", is_enabled=None),
        make_principal("login", "db_login"),
    ]
    principals.append(group("staff", is_enabled=False))
    assert_rows_equal(
        run("orphaned_permissions", acl_entries=entries, host_principals=principals),
        [
            (1, "host1", "data", "share", "host1\\bob", "disabled"),
            (3, "host1", "data", "share", "host1\\login", "missing"),
        ],
    )


def test_migration_impact(run):
    host_map = [
        ("WEB1.old", "n2"),
        ("web1", "n1.new"),
        ("mon01", "n3"),
        ("idle", "n4"),
        ("w", "w"),
    ]
    summary = [hour("09:00", 1), hour("10:00", 2, login_name=""), hour("2024-01-10", 4)]
    summary += [
        hour(host_name="mon01"),
        hour(host_name="w"),
        hour(database_name="Audit_Store"),
    ]
    assert_rows_equal(
        run("migration_impact", host_map=host_map, stored_summary=summary),
        [("web1", "n1", "sales", 2, 3, at("10:00"))],
    )
