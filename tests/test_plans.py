"""Tests for plan triage: thresholds, toxicity scoring, search and the eviction script."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest

from auditloom.plans import jobs, metrics, workload
from tests.builders import make_df, make_query_stats, write_tables
from tests.compare import connect_duckdb, physical_plan

SECOND = 1_000_000

# Execution count; total, max and CPU time in microseconds; expected reason, concern and score.
THRESHOLD_CASES = [
    (10, 10 * SECOND, 2 * SECOND, 10 * SECOND, "ok", "", "3.00"),
    (20, 2 * SECOND, SECOND, 2 * SECOND, "outlier", "max_5x_avg", "11.00"),
    (20, 2 * SECOND, SECOND - 1, 2 * SECOND, "ok", "max_5x_avg", "11.00"),
    (20, 2 * SECOND, 500_000, 2 * SECOND, "ok", "max_5x_avg", "6.00"),
    (20, 2 * SECOND, 499_999, 2 * SECOND, "ok", "", "6.00"),
    (4, 80 * SECOND, 30 * SECOND, 80 * SECOND, "very_slow", "max_10s", "2.50"),
    (4, 80 * SECOND, 30 * SECOND - 1, 80 * SECOND, "ok", "max_10s", "2.50"),
    (4, 20 * SECOND, 10 * SECOND, 20 * SECOND, "ok", "max_10s", "3.00"),
    (4, 20 * SECOND, 10 * SECOND - 1, 20 * SECOND, "ok", "", "3.00"),
    (3, 15 * SECOND, 5 * SECOND, 15 * SECOND, "rare_expensive", "rare_3s", "2.00"),
    (3, 15 * SECOND - 1, 5 * SECOND, 15 * SECOND, "ok", "rare_3s", "2.00"),
    (4, 20 * SECOND, 5 * SECOND, 20 * SECOND, "ok", "", "2.00"),
    (3, 9 * SECOND, 3 * SECOND, 9 * SECOND, "ok", "rare_3s", "2.00"),
    (3, 9 * SECOND - 1, 3 * SECOND, 9 * SECOND, "ok", "", "2.00"),
    (10, 10 * SECOND, SECOND, 2 * SECOND, "waiting", "", "6.00"),
    (10, 10 * SECOND, SECOND, 2 * SECOND + 10, "ok", "", "6.00"),
    (10, 10 * SECOND, SECOND, 0, "waiting", "", None),
    (10, 9, 1, 9, "outlier", "max_5x_avg", None),
    (0, 0, 0, 0, "ok", "", None),
    (0, 0, 30 * SECOND, 0, "very_slow", "max_10s", None),
    (2, 7, 4, 7, "ok", "", "2.33"),
    (10, 10_000, 1005, 10_000, "ok", "", "2.01"),
    (1, 99_999_998, 99_999_998, 1, "very_slow", "max_10s", "99999999.00"),
    (1, 99_999_999, 99_999_999, 1, "very_slow", "max_10s", None),
    (1, 2**63 - 1, 2**63 - 1, 2**63 - 1, "very_slow", "max_10s", "2.00"),
    (1, 4, -2, 4, "ok", "", "0.50"),
]


def collect_toxicity_scores(spark, counters):
    stats = metrics.classify(
        make_df(spark, "query_stats", [make_query_stats(*row) for row in counters])
    )
    return stats.select(
        "toxicity_reason", "concern", metrics.toxicity_score()
    ).collect()


def test_classification_at_threshold_boundaries(spark):
    classified = collect_toxicity_scores(spark, [case[:4] for case in THRESHOLD_CASES])
    for case, row in zip(THRESHOLD_CASES, classified, strict=True):
        assert tuple(row) == (*case[4:6], case[6] and Decimal(case[6])), case


def test_toxicity_score_is_exact_across_magnitudes(spark):
    rng = random.Random(6)
    rounding_cases = [
        (
            600 * unit,
            (200 + 3 * rng.randrange(500)) * unit + rng.choice([-1, 0, 1]),
            900 * unit,
        )
        for unit in (1, 7, 3_000_001, 10**9 + 7, 10**15 + 37) * 40
    ]
    times = rounding_cases + [
        tuple(rng.randrange(1, 2 ** rng.randrange(1, 64)) for _ in "amc")
        for _ in range(2000)
    ]
    for (avg_us, max_us, cpu_us), row in zip(
        times, collect_toxicity_scores(spark, [(1, *case) for case in times])
    ):
        exact = Fraction(max_us, avg_us) + Fraction(avg_us, cpu_us)
        hundredths = math.floor(exact * 100 + Fraction(1, 2))
        assert row[2] == (Decimal(hundredths) / 100 if hundredths < 10**10 else None)


@pytest.fixture(scope="module")
def cache_dir(tmp_path_factory):
    sql_texts = [
        "select a",
        "update b",
        None,
        "select * from sys.dm_exec_query_stats",
        "select c",
        "select d",
    ]
    return write_tables(
        tmp_path_factory.mktemp("cache"),
        query_stats=[
            make_query_stats(
                slowest=9 * (n == 0),
                plan_handle=bytes([n]),
                sql_handle=bytes([n]),
                query_hash=bytes([n in (1, 2, 6)]),
            )
            for n in range(7)
        ],
        sql_text=[(bytes([n]), text) for n, text in enumerate(sql_texts)],
        exec_requests=[(51, b"\x04"), (51, None), (52, b"\x05"), (53, b"\x00")],
        exec_sessions=[(52, "WATCHER "), (53, None)],
        audit_settings=[("IgnoreProgram", "Watcher")],
    )


@pytest.mark.parametrize(
    ("arguments", "plans"),
    [
        ({}, []),
        ({"query_hash": "", "search": ""}, []),
        ({"search": "SELECT"}, [0, 5]),
        ({"search": "s_l%a"}, [0]),
        ({"query_hash": "0x01"}, [1]),
        ({"query_hash": "0x01", "search": "select"}, [0, 1, 5]),
        (
            {"query_hash": "0x01", "search": "select", "exclude_diagnostics": False},
            [0, 1, 2, 3, 5],
        ),
        ({"search": "select", "own_session": 99}, [0, 4, 5]),
        ({"search": "select", "exclude_monitoring": True}, [0]),
        ({"search": "%", "toxic_only": True}, [0]),
    ],
)
def test_search_options(spark, cache_dir, arguments, plans):
    matches = jobs.toxic_plans(spark, cache_dir, **arguments).collect()
    assert sorted(int(row.plan_handle, 16) for row in matches) == plans


@pytest.mark.parametrize(
    "job", [jobs.toxic_plans_by_text, jobs.toxic_plans_by_hash, jobs.toxic_plans_only]
)
def test_sorts_by_score_descending_with_nulls_last(
    spark, awkward_dir, many_partitions, job
):
    scores = [row.toxicity_score for row in job(spark, awkward_dir).collect()]
    non_null_scores = [score for score in scores if score is not None]
    assert 0 < len(non_null_scores) < len(scores)
    assert scores[: len(non_null_scores)] == sorted(non_null_scores, reverse=True)


def test_eviction_script_preserves_line_order_across_part_files(
    spark, sample_dir, tmp_path, many_partitions
):
    script_df = jobs.plan_eviction_script(
        spark, sample_dir, script_dir=str(tmp_path / "script")
    )
    part_files = sorted((tmp_path / "script").glob("part-*"))
    assert len(part_files) > 1
    lines = [line for path in part_files for line in path.read_text().splitlines()]
    assert lines == [
        row.eviction_statement for row in script_df.orderBy("line_no").collect()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    metric_values = connect_duckdb(data_dir).sql("""
        SELECT
            max_elapsed_time AS max_elapsed_us,
            total_elapsed_time // execution_count AS avg_elapsed_us,
            total_worker_time // execution_count AS avg_cpu_us,
            total_logical_reads // execution_count AS avg_logical_reads
        FROM query_stats
        WHERE execution_count > 0
        """).fetchnumpy()
    estimates = jobs.approx_plan_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        product(metric_values, (50, 90, 95, 99))
    )
    for metric, percentile, count, value in estimates:
        values = metric_values[metric]
        tolerance = count / 1000 + 1
        assert count == len(values) and value in values
        first_rank = (values < value).sum() + 1
        last_rank = (values <= value).sum()
        assert (
            first_rank - tolerance <= count * percentile / 100 <= last_rank + tolerance
        )


def test_detects_regression_when_total_time_exceeds_int64(spark):
    stats = [make_query_stats(2, 2**62, plan_handle=b"\x02")] * 3 + [
        make_query_stats(1, 2**58, plan_handle=b"\xff")
    ]
    stats.append(make_query_stats(1, 2**58, plan_handle=b"\x7f"))
    (row,) = workload.find_plan_regressions(
        make_df(spark, "query_stats", stats)
    ).collect()
    assert tuple(row) == ("0xAA", "0x02", 6, 2**61, "0x7F", 2**58, 8.0)


def test_search_by_hash_uses_only_broadcast_joins(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(jobs.toxic_plans_by_hash(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 2
