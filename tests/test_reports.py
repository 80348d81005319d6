"""Tests for reports: boundary conditions, ordering, the SQL API and approximation error."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from auditloom.collection.audit import AuditTable
from auditloom.collection.store import AuditStore
from auditloom.reports import (
    access,
    audience,
    capacity,
    catalog,
    drilldown,
    ignore_rules,
    jobs,
    paths,
    statements,
    views,
)
from auditloom.settings import Settings
from auditloom.sources.tables import Tables
from tests.builders import (
    AS_OF,
    INFRASTRUCTURE_SETTINGS,
    at,
    event,
    make_df,
    hour,
    settings,
    write_tables,
)
from tests.compare import assert_rows_equal, connect_duckdb, physical_plan


def summary(spark, *rows):
    return make_df(spark, "stored_summary", rows)


def test_peak_hour_can_precede_last_access(spark):
    summary_df = summary(spark, hour("10:00", 9), hour("11:00", 2, login_name="ANN "))
    report = access.access_report(summary_df, settings(), AS_OF)
    assert_rows_equal(report, [("sales", "web1", "ann", "shop", at("11:00"), 9)])


def test_cutoff_is_inclusive_in_drilldown_and_exclusive_in_access_report(spark):
    summary_df = summary(spark, hour("2024-01-10 00:00"))
    assert access.access_report(summary_df, settings(), AS_OF).isEmpty()
    assert (
        drilldown.get_database_recent_users(
            summary_df, settings(), "SALES", AS_OF
        ).count()
        == 1
    )


@pytest.mark.parametrize("only", INFRASTRUCTURE_SETTINGS)
def test_access_report_is_empty_unless_both_infrastructure_hosts_are_configured(
    spark, only
):
    assert access.access_report(
        summary(spark, hour()), Settings((only,)), AS_OF
    ).isEmpty()


@pytest.mark.parametrize(
    ("rule", "hides"),
    [
        (("IgnoreHost", "WEB1 "), True),
        (("IgnoreHost", "web_"), False),
        (("IgnoreDatabase", "sal%"), False),
        (("IgnoreLogin", "A_[m-o]"), True),
        (("IgnoreLogin", "an"), False),
        (("IgnoreApplication", "%HO%"), True),
        (("IgnoreProgram", "shop"), False),
    ],
)
def test_only_login_and_application_rules_are_patterns(spark, rule, hides):
    assert (
        access.access_report(summary(spark, hour()), settings(rule), AS_OF).isEmpty()
        == hides
    )


def test_database_pattern_has_no_implicit_wildcards(spark):
    summary_df = summary(spark, hour())
    counts = [
        access.access_report(summary_df, settings(), AS_OF, p).count()
        for p in ("", "SAL%", "sal")
    ]
    assert counts == [1, 1, 0]


def test_monitoring_traffic_counts_as_use_but_not_as_legitimate_use(spark):
    catalog_df = make_df(
        spark, "db_catalog", [(1, "Master", 0), (5, "Sales", 0), (6, "Old", 6)]
    )
    summary_df = summary(spark, hour(host_name="MON01"))
    assert_rows_equal(
        catalog.find_unused_databases(catalog_df, summary_df), [("Old (offline)", 6)]
    )
    assert_rows_equal(
        catalog.find_decommission_candidates(catalog_df, summary_df, settings(), AS_OF),
        [
            ("Sales", 0, "infrastructure_only", None, 0, 0),
            ("Old", 6, "never_used", None, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("database", "expected"),
    [
        ("SALES ", [("Sales", "01/05/25", 1), ("Sales", "01/06/25", 2)]),
        ("never used", [("Never Used", None, None)]),
        ("used earlier", []),
        ("not listed", []),
    ],
)
def test_trends_match_between_python_and_sql(spark, tmp_path, database, expected):
    hourly_rows = [
        hour("2025-01-05"),
        hour("00:00", 2),
        hour("01:00", 4),
        hour(database_name="not listed"),
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            db_catalog=[(5, "Sales", 0), (6, "Never Used", 0), (7, "used earlier", 0)],
            stored_summary=[
                *hourly_rows,
                hour("2025-01-04 23:00", database_name="used earlier"),
            ],
            audit_settings=INFRASTRUCTURE_SETTINGS,
            trace_events=[],
        ),
    )
    date_range = at("2025-01-05"), at("2025-01-06")
    trends = catalog.compute_database_trends(
        tables["db_catalog"], tables["stored_summary"], database, *date_range
    )
    assert_rows_equal(trends, expected)

    views.register_sql(tables)
    call = "database_trends(?, TIMESTAMP_NTZ '2025-01-05', TIMESTAMP_NTZ '2025-01-06')"
    assert_rows_equal(spark.sql(f"SELECT * FROM {call}", args=[database]), expected)


def test_settings_can_be_looked_up_from_sql(spark, awkward_dir):
    views.register_sql(Tables(spark, awkward_dir))
    calls = "audit_setting('sqlinstancename '), audit_setting('none'), audit_setting('none', '20')"
    assert_rows_equal(spark.sql(f"SELECT {calls}"), [("DB01", None, "20")])


def test_maintenance_window_can_span_week_boundary(spark):
    busy_hours = [
        hour(f"2025-01-{6 + slot // 24:02d} {slot % 24:02d}:00", 5)
        for slot in range(2, 166)
    ]
    assert_rows_equal(
        capacity.find_maintenance_windows(summary(spark, *busy_hours)),
        [("sales", 166, 0, 820)],
    )


@pytest.mark.parametrize(
    ("job", "order", "descending"),
    [
        (jobs.access_report, lambda row: row[:4], False),
        (jobs.access_report_by_pattern, lambda row: row[:4], False),
        (jobs.database_activity, lambda row: row.date_hour, True),
        (jobs.database_legit_activity, lambda row: row.date_hour, True),
        (jobs.database_recent_users, lambda row: row.last_access, True),
    ],
)
def test_report_rows_are_sorted(
    spark, sample_dir, many_partitions, job, order, descending
):
    keys = list(map(order, job(spark, sample_dir).collect()))
    assert len(set(keys)) > 1
    assert keys == sorted(keys, reverse=descending)


@pytest.fixture
def store_dir(spark, tmp_path):
    """Create a store with two daily partitions older than a year and two within the past year."""
    seed_rows = [
        hour(),
        hour("2023-01-01"),
        hour("2024-01-09", 9),
        hour("2024-01-11", 5),
    ]
    seed_dir = write_tables(tmp_path / "old", stored_summary=seed_rows)
    rules = [*INFRASTRUCTURE_SETTINGS, ("IgnoreLogin", "_")]
    data_dir = write_tables(
        tmp_path / "new", audit_settings=rules, db_catalog=[(7, "Sales", 0)]
    )
    AuditStore(spark, data_dir, seed_dir).summarize()
    return data_dir


def test_access_report_prunes_partitions_older_than_one_year(spark, store_dir):
    (old_file,) = Path(store_dir).glob(
        "stored_summary.parquet/period=2023-01-01/part-*"
    )
    old_file.write_text(
        "Corrupted for the test: opening this file would fail the report."
    )

    report = jobs.access_report(spark, store_dir)
    plan = physical_plan(report, "formatted")
    assert re.search(r"PartitionFilters: .*period#\d+ >= 2024-01-10", plan)
    assert "GreaterThan(date_hour,2024-01-10T00:00)" in plan
    assert "Join" not in plan
    assert plan.index("RLIKE") > plan.index("partial_max")
    assert_rows_equal(
        report.select("last_access", "peak_hourly_hits"), [(at("10:00"), 5)]
    )


def test_drilldown_pushes_down_database_filter(spark, store_dir):
    activity_df = jobs.database_activity(spark, store_dir, database="SALES")
    assert "StringStartsWith(database_name,sal)" in physical_plan(
        activity_df, "formatted"
    )
    assert activity_df.count() == 4


def test_trends_prune_partitions_outside_date_range(spark, store_dir):
    date_range = {"start": at("2024-01-10"), "end": at("2024-01-11")}
    trends = jobs.database_trends(spark, store_dir, database="sales", **date_range)
    assert re.search(
        r"PartitionFilters: .* <= 2024-01-11", physical_plan(trends, "formatted")
    )
    assert_rows_equal(trends, [("Sales", "01/11/24", 5)])


def test_event_reports_read_from_store_audit_table(spark, tmp_path):
    store_dir = write_tables(tmp_path, audit_settings=INFRASTRUCTURE_SETTINGS)
    events = [event(login_name=None), event(host_name="MON01", source_seq=2)]
    AuditTable(spark, store_dir).append(make_df(spark, "trace_events", events))
    report = jobs.transaction_summary(spark, store_dir)
    assert_rows_equal(report, [(at("10:00"), "sales", "web1", None, "shop", 1)])
    assert_rows_equal(
        jobs.statement_shapes(spark, store_dir), [("sales", "select ?", 2, 1)]
    )


def test_top_users_applies_window_group_limit_before_shuffle(spark):
    hits = {"a": 0, "b": 6, "c": 2, "d": 2}
    summary_df = summary(
        spark, *(hour(hits=count, login_name=name) for name, count in hits.items())
    )
    top_users_df = audience.get_top_database_users(summary_df, 2)
    assert re.search(r"WindowGroupLimit .*Partial", physical_plan(top_users_df))
    expected = [("b", 1, 0.6), ("c", 2, 0.2)]
    assert_rows_equal(
        top_users_df.select("login_name", "user_rank", "hit_share"), expected
    )


def test_lapse_threshold_depends_on_client_access_frequency(spark):
    days = {
        "daily, gone": ["2025-01-05", "2025-01-06", "2025-01-07"],
        "daily, just in time": ["2025-01-06", "2025-01-07", "2025-01-08"],
        "monthly": ["2024-10-01", "2024-11-01", "2024-12-01"],
        "too rare to tell": ["2024-06-01", "2024-06-02", "2024-06-02 05:00"],
    }
    summary_df = summary(
        spark, *(hour(day, login_name=name) for name in days for day in days[name])
    )
    lapsed_df = paths.lapsed_access_paths(summary_df, AS_OF, min_days=3, factor=2)
    assert_rows_equal(
        lapsed_df.select("login_name", "silent_days"), [("daily, gone", 3)]
    )


def test_ignore_rule_candidates_report_scanner_with_exclusive_database_count(spark):
    scanner_rows = [
        hour(database_name=name, login_name="scan")
        for name in ("sales", "old1", "old2")
    ]
    report = access.access_report(
        summary(spark, hour(), *scanner_rows), settings(), AS_OF
    )
    candidates = ignore_rules.find_ignore_rule_candidates(report, min_databases=3)
    assert_rows_equal(candidates, [("scan", "shop", 3, 2, at("10:00"))])


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_clients_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clients, hits = {}, Counter()
    for date_hour, *names, count in (
        connect_duckdb(data_dir).sql("FROM stored_summary").fetchall()
    ):
        database, *client = (name.rstrip(" ").lower() for name in names)
        key = database, date_hour.date().replace(day=1)
        clients.setdefault(key, set()).add(tuple(client))
        hits[key] += count

    estimates = jobs.approx_distinct_clients(spark, data_dir).collect()
    assert {row[:2]: row.hits for row in estimates} == dict(hits)
    for row in estimates:
        hosts, logins, _ = map(set, zip(*clients[row[:2]]))
        assert_close(row.approx_hosts, len(hosts))
        assert_close(row.approx_logins, len(logins))
        assert_close(row.approx_clients, len(clients[row[:2]]))


def test_rolling_logins_count_distinct_logins_over_30_days(spark):
    # Each day has 5,000 logins, of which 1,000 are new. Day 10 has no rows.
    base_df = (
        spark.range(40 * 5000)
        .selectExpr("id div 5000 AS day", "id % 5000 AS n")
        .filter("day != 10")
    )
    summary_df = base_df.selectExpr(
        "timestampadd(DAY, day, TIMESTAMP_NTZ '2024-03-01 23:00:00') AS date_hour",
        "'Sales' AS database_name",
        "string(day * 1000 + n) AS login_name",
    )
    estimates = audience.approx_rolling_logins(summary_df).collect()
    assert len(estimates) == 39
    for row in estimates:
        day = (row.event_date - at("2024-03-01").date()).days
        days = [d for d in range(max(day - 29, 0), day + 1) if d != 10]
        assert_close(row.approx_day_logins, 5000)
        assert (
            abs(row.approx_30_day_logins - (5000 + (days[-1] - days[0]) * 1000)) < 900
        )


def test_rolling_window_excludes_logins_from_30_days_earlier(spark):
    login_by_day = {"2024-01-01": "", "2024-01-30": "b", "2024-01-31": "B "}
    summary_df = summary(
        spark, *(hour(day, login_name=login) for day, login in login_by_day.items())
    )
    estimates = (
        audience.approx_rolling_logins(summary_df).orderBy("event_date").collect()
    )
    assert [row[2:] for row in estimates] == [(1, 1), (1, 2), (1, 1)]


def test_finds_frequent_statements_in_high_cardinality_data(spark, many_partitions):
    total = 400_000
    counts = {"hot": 130_000, "": 4000, "Edge 📦": 400, "edge 📦": 400, "too rare": 199}
    text_col, offset = col("id").cast("string"), 0
    for statement, count in counts.items():
        in_range = (col("id") * 7919 % total).between(offset, offset + count - 1)
        text_col = when(in_range, statement).otherwise(text_col)
        offset = offset + count
    events = spark.range(0, total + 50, 1, 5).select(
        when(col("id") < total, text_col).alias("text_data")
    )

    estimates = statements.approx_frequent_statements(events).collect()
    assert sorted(row.statement_text for row in estimates) == sorted(
        counts.keys() - {"too rare"}
    )
    for row in estimates:
        assert row.total_events == total
        assert 0 <= row.approx_events - counts[row.statement_text] <= total * 0.0005
