"""Test general-purpose operators against brute-force results and under data skew."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, spark_partition_id, struct

from auditloom.functions.names import fold
from auditloom.operators import graphs, joins, sessions
from auditloom.operators.ordering import GlobalOrder, sort_with_salt
from auditloom.sources.scratch import Scratch
from tests.builders import at, make_df
from tests.compare import assert_rows_equal, physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


def partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregation_stages(spark, configure, how):
    configure(NO_BROADCAST_CONF)
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )
    counts_df = facts_df.groupBy("key").count()
    result_df = (
        joins.skew_join(facts_df, counts_df, ["key"], how)
        .groupBy("key")
        .agg(F.max(struct("*")))
    )
    assert len(result_df.collect()) == 500
    assert "skew=true" in physical_plan(result_df)


def test_fan_out_join_spreads_many_to_many_key_across_partitions(spark, configure):
    configure(NO_BROADCAST_CONF)
    left = [("hot", n) for n in range(60)] + [("cold", 0), ("only left", 0), (None, 0)]
    right = [("hot", n) for n in range(45)] + [("cold", 1), ("cold", 1), (None, 0)]
    input_dfs = make_df(spark, "key string, a int", left), make_df(
        spark, "key string, b int", right
    )
    joined_df = joins.fan_out_join(*input_dfs, "key", tile=10)
    assert_rows_equal(
        joined_df,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key and key == right_key
        ],
    )
    assert max(partition_sizes(joined_df)) < 60 * 45 / 3


def test_broadcast_if_small_respects_row_limit(spark, configure):
    configure(NO_BROADCAST_CONF)
    df = spark.range(100)
    assert "Broadcast" in physical_plan(
        df.join(joins.broadcast_if_small(df, 100), "id")
    )
    assert "Broadcast" not in physical_plan(
        df.join(joins.broadcast_if_small(df, 99), "id")
    )


def test_upsert_replaces_all_rows_with_matching_key(spark):
    target_df = make_df(spark, "audit_settings", [("A", "1"), ("a ", "2"), ("B", "3")])
    updates_df = make_df(spark, "audit_settings", [("a", "4"), ("C", "5")])
    upserted_df = joins.upsert_by_key(target_df, updates_df, [fold("param_name")])
    assert_rows_equal(upserted_df, [("B", "3"), ("a", "4"), ("C", "5")])


def test_running_aggregates_match_sequential_calculation(spark, many_partitions):
    rng = random.Random(1)
    values = [rng.randrange(-(2**61), 2**62) for _ in range(500)]
    rows = list(enumerate(values))
    order = GlobalOrder(
        make_df(spark, "n int, value bigint", rng.sample(rows, 500)), ["n"]
    )
    result_df = order.rows.select(
        "n",
        order.row_number(10),
        order.running_share("value"),
        order.earlier_max("value"),
    )
    assert physical_plan(result_df).count("Exchange") == 1
    running_shares = [
        running_total / sum(values) for running_total in accumulate(values)
    ]
    assert_rows_equal(
        result_df,
        zip(
            range(500), range(10, 510), running_shares, [None, *accumulate(values, max)]
        ),
    )


def test_row_number_follows_sort_order_with_mixed_types_and_nulls(
    spark, many_partitions
):
    choice = random.Random(3).choice
    timestamps = [
        None,
        at("1900-01-01"),
        at("2024-03-10 02:30"),
        at("2024-03-10 02:30:00.000001"),
    ]
    rows = [
        (
            choice(timestamps),
            choice([None, "", "é", '"']),
            choice([None, b"\x00", b"\xff"]),
            n,
        )
        for n in range(400)
    ]
    df = make_df(spark, "time timestamp_ntz, name string, handle binary, n int", rows)
    sort_keys = [
        isnull("name"),
        "time",
        "name",
        "handle",
        -col("n").cast("decimal(10,2)"),
    ]
    order = GlobalOrder(df, sort_keys)
    numbered_rows = order.rows.select(order.row_number(), "n").collect()
    assert numbered_rows == list(
        enumerate((row.n for row in df.orderBy(*sort_keys).collect()), start=1)
    )
    assert max(partition_sizes(order.rows)) < 400 / 8


def test_salted_sort_spreads_duplicate_keys_across_partitions(spark, many_partitions):
    df = spark.range(0, 9000, 1, 8).selectExpr("if(id % 2 = 0, 4000, id) AS key")
    sorted_rows = (
        sort_with_salt(df, "key").withColumn("task", spark_partition_id()).collect()
    )
    assert [row.key for row in sorted_rows] == sorted(row.key for row in df.collect())
    assert max(Counter(row.task for row in sorted_rows).values()) < 9000 / 4


def test_sessionization_and_peak_overlap_match_brute_force(spark, many_partitions):
    rng, gap = random.Random(2), timedelta(minutes=30)
    offsets = [
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=20),
    ]
    events = [
        (
            rng.choice([None, *range(12)]),
            at("00:00") + rng.randrange(150) * gap / 3 + rng.choice(offsets),
        )
        for _ in range(700)
    ]
    expected = []
    for client in {client for client, _ in events}:
        previous_ts = None
        for ts in sorted(ts for event_client, ts in events if event_client == client):
            if previous_ts is None or ts - previous_ts > gap:
                expected.append([client, ts, ts, 0])
            expected[-1][2:] = [ts, expected[-1][3] + 1]
            previous_ts = ts

    events_df = make_df(spark, "client int, start_time timestamp_ntz", events)
    sessions_df = sessions.merge_spans(
        sessions.build_activity_spans(events_df, ["client"], gap), ["client"], gap
    )
    assert_rows_equal(sessions_df, expected)

    active_session_counts = Counter(
        ts
        for ts in sorted({start for _, start, _, _ in expected})
        for _, start, end, _ in expected
        if start <= ts <= end
    )
    ((peak_time, peak_count),) = active_session_counts.most_common(1)
    overlap_df = sessions.compute_peak_overlap(
        sessions_df.withColumn("server", lit("s")), "server"
    )
    assert_rows_equal(overlap_df, [("s", len(expected), peak_count, peak_time)])


def make_edge_case_graph():
    """Build a graph with a long shuffled chain, cycle, hub, self-loop, duplicate and random edges."""
    rng = random.Random(4)
    chain = rng.sample(range(100, 170), 70)
    edges = list(zip(chain, chain[1:])) + [(1, 2), (2, 3), (3, 1), (3, 1), (4, 4)]
    edges += [(node, 250) for node in range(200, 300)]
    return edges + [
        (rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(60)
    ]


def bfs_distances(edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    for start in list(successors):
        visited, frontier, depth = {start}, {start}, 0
        while (
            frontier := set().union(*(successors[node] for node in frontier)) - visited
        ):
            visited, depth = visited | frontier, depth + 1
            yield from ((start, node, depth) for node in frontier)


def test_shortest_paths_match_bfs(spark, scratch):
    edges = make_edge_case_graph()
    paths_df = graphs.shortest_paths(
        make_df(spark, "source int, target int", edges), scratch
    )
    assert_rows_equal(paths_df, bfs_distances(edges))


def test_shortest_paths_avoid_cubic_work_on_dense_transitive_closure(
    spark, scratch, monkeypatch
):
    rng, join_row_counts = random.Random(8), []
    edges = [(node % 200, rng.randrange(200)) for node in range(600)]

    def join_and_count(*args):
        joined_df = joins.fan_out_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(graphs, "CHEAP_JOIN_ROWS", 0)
    monkeypatch.setattr(graphs, "fan_out_join", join_and_count)
    paths_df = graphs.shortest_paths(
        make_df(spark, "source int, target int", edges), scratch
    )
    assert_rows_equal(paths_df, bfs_distances(edges))
    assert sum(join_row_counts) < 3 * 200 * len(edges)


def test_connected_components_match_bfs(spark, scratch):
    edges, min_reachable = make_edge_case_graph(), {}
    for node, target, _ in bfs_distances(edges + [edge[::-1] for edge in edges]):
        if target < min_reachable.get(node, node):
            min_reachable[node] = target
    components_df = graphs.connected_components(
        make_df(spark, "source int, target int", edges), scratch
    )
    assert_rows_equal(components_df, min_reachable.items())


def reached_from(start, edges):
    visited = {start}
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return visited


def test_reachability_and_strongly_connected_components_match_brute_force(
    spark, scratch
):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(85)]
    cliques = [range(100, 105), range(110, 115), range(120, 125)]
    edges += [(a, b) for clique in cliques for a in clique for b in clique] + [
        (100, 110),
        (111, 120),
    ]
    edges += [
        (104, 130),
        (130, 131),
        (131, 103),
        (140, 141),
        (141, 140),
        (141, 142),
        (142, 141),
    ]
    reachable = {node: reached_from(node, edges) for edge in edges for node in edge}
    edges_df = make_df(spark, "source int, target int", edges)

    start_nodes_df = make_df(spark, "source int", zip([0, 1, 1, 100, 999]))
    expected = [
        (start, node)
        for start in (0, 1, 100, 999)
        for node in reached_from(start, edges)
    ]
    assert_rows_equal(
        graphs.find_reachable_nodes(edges_df, start_nodes_df, scratch), expected
    )

    component_ids = {node: node for node in reachable}
    component_ids.update(
        graphs.strongly_connected_components(edges_df, scratch).collect()
    )
    for source in reachable:
        mutually_reachable = {
            target for target in reachable[source] if source in reachable[target]
        }
        assert {
            target
            for target in reachable
            if component_ids[target] == component_ids[source]
        } == mutually_reachable
