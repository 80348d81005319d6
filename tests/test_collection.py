"""Tests for audit store imports, summaries, failure recovery and reset."""

import logging
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditloom.collection import jobs, rollup
from auditloom.collection.audit import AuditTable, assign_event_ids
from auditloom.collection.constraints import Constraints, count_violations
from auditloom.collection.events import filter_accepted_events
from auditloom.collection.register import LastAccessRegister
from auditloom.collection.store import AuditStore
from auditloom.collection.summary import SummaryTable
from auditloom.settings import TRACE_PATH, SiteConfig
from auditloom.sources import stored
from auditloom.sources.exports import write_export
from auditloom.sources.journal import Journal
from auditloom.sources.stored import DatePartitionedTable
from tests.builders import (
    INFRASTRUCTURE_SETTINGS,
    make_arrow_table,
    at,
    event,
    make_df,
    hour,
    write_tables,
)
from tests.compare import assert_rows_equal, physical_plan, collect_sorted_rows
from tests.failures import stopped_at

FIRST_BATCH = [
    event("10:59:59", source_seq=1),
    event("10:00", source_seq=2),
    event("11:00", source_seq=3),
]
SECOND_BATCH = [event("10:30", source_seq=4, batch_id=2)] * 2 + [
    event("1900-01-01", batch_id=2, source_seq=5)
]
EXPECTED_HOURLY_COUNTS = [(at("1900-01-01"), 1), (at("10:00"), 4), (at("11:00"), 1)]


def create_trace_df(spark, events):
    return make_df(spark, "trace_events", events)


def list_data_files(directory):
    return {path for path in directory.rglob("part-*") if "_progress" not in path.parts}


def test_accepts_only_complete_client_events_in_user_databases(spark):
    accepted = [
        event(database_id=5),
        event(application_name=None, login_name=None),
        event(host_name=""),
    ]
    rejected = [
        event(database_id=4),
        event(database_id=None),
        event(application_name="TRACER "),
    ]
    rejected += [event(None), event(host_name=None), event(database_name=None)]
    assert collect_sorted_rows(
        filter_accepted_events(create_trace_df(spark, accepted + rejected))
    ) == collect_sorted_rows(create_trace_df(spark, accepted))


def test_rollup_groups_by_normalized_names(spark):
    events = [
        event(host_name="WEB1", application_name=None, login_name="one\\" + "x" * 44),
        event(
            host_name="web1 ", application_name="", login_name="TWO\\" + "X" * 44 + " "
        ),
    ]
    assert_rows_equal(
        rollup.hourly_rollup(create_trace_df(spark, events)),
        [(at("10:00"), "sales", "web1", "x" * 40, "", 2)],
    )


def test_incremental_imports_continue_id_sequence_and_are_idempotent(
    spark, tmp_path, caplog
):
    incremental_table = AuditTable(spark, tmp_path / "a")
    bulk_table = AuditTable(spark, tmp_path / "b")
    with caplog.at_level(logging.INFO, "auditloom"):
        appended_counts = [
            incremental_table.append(create_trace_df(spark, rows))
            for rows in (FIRST_BATCH, FIRST_BATCH + SECOND_BATCH, SECOND_BATCH)
        ]
    assert appended_counts == [3, 3, 0]
    assert "3 rows imported" in caplog.text

    bulk_table.append(create_trace_df(spark, SECOND_BATCH + FIRST_BATCH))
    assert collect_sorted_rows(incremental_table.read()) == collect_sorted_rows(
        bulk_table.read()
    )
    times = ["10:00", "10:59:59", "11:00", "1900-01-01", "10:30", "10:30"]
    assert_rows_equal(
        incremental_table.read().select("id", "start_time"),
        enumerate(map(at, times), start=1),
    )
    for path in list_data_files(tmp_path):
        ids = pq.read_table(path, columns=["id"])["id"].to_pylist()
        assert ids == sorted(ids)


@pytest.mark.parametrize("job", [jobs.import_trace, jobs.hourly_collection_cycle])
def test_id_assignment_splits_skewed_duplicates_across_tasks(
    spark, tmp_path, many_partitions, job
):
    events = [event(source_seq=4000 if i % 2 else i) for i in range(9000)]
    data_dir = write_tables(tmp_path / "data", trace_events=events, stored_summary=[])
    job(spark, data_dir, store_dir=str(tmp_path / "store"))

    data_files = sorted(list_data_files(tmp_path / "store" / "audit_events.parquet"))
    ids_per_file = [pq.read_table(path)["id"].to_pylist() for path in data_files]
    assert sum(ids_per_file, []) == list(range(1, 9001))
    assert max(map(len, ids_per_file)) < 9000 / 4


def test_id_assignment_bounds_backfill_partition_size_regardless_of_parallelism(spark):
    event_count = 1_000_000 * spark.sparkContext.defaultParallelism
    df, _ = assign_event_ids(
        create_trace_df(spark, FIRST_BATCH), trace_rows=event_count
    )
    assert event_count / df.rdd.getNumPartitions() <= 250_000


def test_task_size_does_not_affect_ids_or_counts_of_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        event(login_name=None, text_data=None),
        event(None),
        event(host_name="", text_data=""),
    ]
    edge_cases += [event(application_name=None, text_data="é" * 1200)]
    events = [row | {"source_seq": i} for i, row in enumerate(edge_cases * 100)] * 2
    data_dir = write_tables(
        tmp_path / "data", trace_events=events, stored_summary=[hour()]
    )
    large_task_dir = tmp_path / "large"
    small_task_dir = tmp_path / "small"
    expected = collect_sorted_rows(
        jobs.hourly_collection_cycle(spark, data_dir, store_dir=str(large_task_dir))
    )

    monkeypatch.setattr("auditloom.collection.audit.TASK_ROWS", 50)
    assert (
        collect_sorted_rows(
            jobs.hourly_collection_cycle(spark, data_dir, store_dir=str(small_task_dir))
        )
        == expected
    )
    assert collect_sorted_rows(
        AuditTable(spark, small_task_dir).read()
    ) == collect_sorted_rows(AuditTable(spark, large_task_dir).read())
    data_files = list_data_files(small_task_dir / "audit_events.parquet")
    assert max(pq.read_metadata(path).num_rows for path in data_files) <= 50


def test_ids_are_stable_when_input_splits_change_as_after_executor_loss(
    spark, tmp_path, many_partitions, configure
):
    events = [event(source_seq=i // 1000) for i in range(3000)]
    pq.write_table(
        make_arrow_table("trace_events", events),
        tmp_path / "t.parquet",
        row_group_size=100,
    )
    df, row_count = assign_event_ids(spark.read.parquet(str(tmp_path)))
    for split_size in ("128m", "5k"):
        configure({"spark.sql.files.maxPartitionBytes": split_size})
        assert_rows_equal(
            df.select("id", "source_seq"),
            [(i + 1, i // 1000) for i in range(row_count)],
        )


def test_batch_without_accepted_events_consumes_no_ids(spark, tmp_path):
    store = AuditStore(spark, tmp_path)
    batches = [
        [event(None, batch_id=0)],
        FIRST_BATCH,
        [event(database_id=1, batch_id=9)],
        SECOND_BATCH,
    ]
    assert [store.audit.append(create_trace_df(spark, rows)) for rows in batches] == [
        0,
        3,
        0,
        3,
    ]
    store.summary.add(create_trace_df(spark, []), [0])
    store.summarize()
    assert_rows_equal(store.audit.read().select("id"), zip(range(1, 7)))
    assert_rows_equal(
        store.summary.read().select("date_hour", "hits"), EXPECTED_HOURLY_COUNTS
    )


def test_rerunning_cycle_leaves_files_unchanged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", trace_events=FIRST_BATCH, stored_summary=[hour(hits=5)]
    )
    jobs.hourly_collection_cycle(spark, data_dir, store_dir=str(tmp_path / "store"))
    paths_before = set((tmp_path / "store").rglob("*"))
    summary_df = jobs.hourly_collection_cycle(
        spark, data_dir, store_dir=str(tmp_path / "store")
    )
    assert set((tmp_path / "store").rglob("*")) == paths_before
    assert_rows_equal(
        summary_df.select("date_hour", "hits"), [(at("10:00"), 7), (at("11:00"), 1)]
    )


def test_cycle_does_not_double_count_summarized_batch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", trace_events=FIRST_BATCH + SECOND_BATCH, stored_summary=[]
    )
    for job in (
        jobs.summarize_latest_batch,
        jobs.summarize_latest_batch,
        jobs.hourly_collection_cycle,
    ):
        summary_df = job(spark, data_dir, store_dir=str(tmp_path / "store"))
    assert_rows_equal(summary_df.select("date_hour", "hits"), EXPECTED_HOURLY_COUNTS)


@pytest.mark.parametrize(
    "point",
    [
        pytest.param((Journal, "write", 1), id="events written but not noted"),
        pytest.param((SummaryTable, "add", 1), id="between import and summary"),
        pytest.param((Journal, "write", 2), id="merge staged but not noted"),
        pytest.param(
            (DatePartitionedTable, "_publish", 1), id="merge noted but not published"
        ),
        pytest.param((Journal, "write", 3), id="merge published but not noted"),
    ],
)
def test_next_cycle_recovers_from_failure_at_any_step(spark, tmp_path, point):
    AuditStore(spark, tmp_path).collect(create_trace_df(spark, FIRST_BATCH))
    with stopped_at(*point):
        AuditStore(spark, tmp_path).collect(create_trace_df(spark, SECOND_BATCH))

    restarted_store = AuditStore(spark, tmp_path)
    restarted_store.collect(create_trace_df(spark, FIRST_BATCH + SECOND_BATCH))
    assert_rows_equal(
        restarted_store.summary.read().select("date_hour", "hits"),
        EXPECTED_HOURLY_COUNTS,
    )
    assert_rows_equal(restarted_store.audit.read().select("id"), zip(range(1, 7)))


def test_failed_initial_summary_is_rebuilt_from_audit_table(spark, tmp_path):
    with stopped_at(Journal, "write", 2):
        AuditStore(spark, tmp_path).collect(create_trace_df(spark, FIRST_BATCH))
    restarted_store = AuditStore(spark, tmp_path)
    restarted_store.collect(create_trace_df(spark, SECOND_BATCH))
    assert_rows_equal(
        restarted_store.summary.read().select("date_hour", "hits"),
        EXPECTED_HOURLY_COUNTS,
    )


def test_ignores_uncommitted_output_of_failed_initial_merge(spark, tmp_path):
    summary = SummaryTable(spark, tmp_path)
    with stopped_at(Journal, "write"):
        summary.add(create_trace_df(spark, SECOND_BATCH), [2])
    summary.add(create_trace_df(spark, FIRST_BATCH), [1])
    summary.add(create_trace_df(spark, SECOND_BATCH), [2])
    assert_rows_equal(
        summary.read().select("date_hour", "hits"), EXPECTED_HOURLY_COUNTS
    )


def test_summary_rewrites_only_affected_date_partitions(spark, tmp_path):
    initial_rows = [
        hour("2024-12-05 10:00"),
        hour("10:00", host_name="WEB1"),
        hour("10:00"),
    ]
    data_dir = write_tables(tmp_path / "data", stored_summary=initial_rows)
    store = AuditStore(spark, tmp_path / "store", opening_dir=data_dir)
    store.summarize()
    files_before = list_data_files(tmp_path / "store")
    store.collect(create_trace_df(spark, FIRST_BATCH))

    assert {path.parent.name for path in files_before if path.exists()} == {
        "period=2024-12-05"
    }
    expected = [(at("2024-12-05 10:00"), 1), (at("10:00"), 4), (at("11:00"), 1)]
    assert_rows_equal(store.summary.read().select("date_hour", "hits"), expected)


def test_summary_is_partitioned_by_day_regardless_of_size(spark, tmp_path):
    days = ["2024-11-01", "2024-11-30", "2025-01-02"]
    data_dir = write_tables(tmp_path / "data", stored_summary=map(hour, days))
    summary = SummaryTable(spark, tmp_path / "store", data_dir)
    assert_rows_equal(summary.read().select("date_hour"), zip(map(at, days)))

    for batch_id, day in enumerate(
        ["2025-01-06", "2024-11-30", "2024-11-15", "2025-02-01"]
    ):
        reopened_summary = SummaryTable(spark, tmp_path / "store", data_dir)
        reopened_summary.add(create_trace_df(spark, [event(day)]), [batch_id])
        days.append(day)
    partition_dates = {
        path.parent.name.removeprefix("period=")
        for path in list_data_files(tmp_path / "store")
    }
    assert partition_dates == set(days)
    assert_rows_equal(
        summary.read().select("date_hour", "hits"), Counter(map(at, days)).items()
    )


def test_merge_shuffles_only_affected_hours_and_publishes_without_shuffle(
    spark, tmp_path, monkeypatch
):
    summary = SummaryTable(spark, tmp_path)
    plans = []
    original_replace_table = stored.replace_table
    summary.add(create_trace_df(spark, FIRST_BATCH), [1])
    affected_df, unaffected_df = summary.read_near(
        rollup.to_summary_rows(create_trace_df(spark, SECOND_BATCH))
    )
    assert (affected_df.first().date_hour, unaffected_df.first().date_hour) == (
        at("10:00"),
        at("11:00"),
    )

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(physical_plan(df))
        original_replace_table(df, *args, **kwargs)

    monkeypatch.setattr(stored, "replace_table", capture_plan_and_write)
    summary.add(create_trace_df(spark, SECOND_BATCH), [2])
    assert ["Exchange" in plan for plan in plans] == [True, False]


def test_store_reconciles_after_cycle_imports_csv_exports(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", stored_summary=[hour(hits=5)])
    source_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    write_export(create_trace_df(spark, FIRST_BATCH), source_dir, "csv")
    trace_files = jobs.TraceFiles(source_dir, "csv")
    jobs.hourly_collection_cycle(
        spark, data_dir, trace=trace_files, store_dir=store_dir
    )
    reconciliation_df = jobs.balance_store(spark, data_dir, store_dir=store_dir)
    assert_rows_equal(reconciliation_df, [(at("10:00").date(), 3, 5, 8)])


def test_constraints_apply_to_any_table(spark):
    df = make_df(
        spark, "n int, name string", [(1, "éé"), (1, "ÉÉ "), (2, None), (2, None)]
    )
    constraints = Constraints(
        "names", key=["n", "name"], not_null=["n", "name"], widths=[("name", 2)]
    )
    expected = {"key:names": 2, "not_null:n": 0, "not_null:name": 2, "width:name:2": 1}
    assert_rows_equal(count_violations(df, constraints), expected.items())


def test_read_batches_scans_only_required_partitions(spark, tmp_path):
    audit = AuditTable(spark, tmp_path)
    audit.append(create_trace_df(spark, FIRST_BATCH))
    audit.append(create_trace_df(spark, SECOND_BATCH))
    input_files = audit.read_batches(frozenset([2])).inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {"first_id=4"}


def test_store_never_overwrites_source_summary(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_summary=[hour()])
    with pytest.raises(ValueError, match="apart from the source"):
        AuditStore(spark, data_dir, opening_dir=data_dir)
    with pytest.raises(FileExistsError, match="not a table of a store"):
        SummaryTable(spark, data_dir).add(create_trace_df(spark, FIRST_BATCH), [1])
    with pytest.raises(FileNotFoundError, match="left as it is"):
        jobs.reset_store(spark, data_dir)


def test_tracks_thousands_of_non_contiguous_batch_ids(spark, tmp_path):
    events_df = create_trace_df(
        spark, [event(batch_id=3 * i, source_seq=i) for i in range(2000)]
    )
    audit = AuditTable(spark, tmp_path)
    assert [
        audit.append(events_df.filter("batch_id > 0")),
        audit.append(events_df),
    ] == [1999, 1]


def test_reset_preserves_schemas_and_restarts_id_sequences(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", stored_summary=[hour("2024-01-01")])
    store = AuditStore(spark, tmp_path / "store", opening_dir=data_dir)
    store.collect(create_trace_df(spark, FIRST_BATCH + SECOND_BATCH))
    jobs.reset_store(spark, tmp_path / "store")
    for table in (store.audit, store.summary):
        stored_df = spark.read.parquet(table.path)
        assert stored_df.isEmpty()
        assert stored_df.dtypes[:-1] == table.read().dtypes

    reopened_store = AuditStore(spark, tmp_path / "store", opening_dir=data_dir)
    for _ in range(2):
        reopened_store.collect_as_next_batch(
            create_trace_df(spark, [event(batch_id=9)])
        )
    assert_rows_equal(
        reopened_store.audit.read().select("id", "batch_id"), [(1, 1), (2, 2)]
    )
    assert_rows_equal(reopened_store.summary.read(), [hour(hits=2).values()])


def test_reset_collection_bounds_task_size_for_single_timestamp_backlog(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", stored_summary=[hour("2024-01-01")])
    sequence_df = spark.range(800_000).toDF("source_seq")
    backlog_df = sequence_df.crossJoin(
        create_trace_df(spark, [event(login_name=None)]).drop("source_seq")
    )
    backlog_df.unionByName(create_trace_df(spark, SECOND_BATCH)).write.parquet(
        f"{data_dir}/trace_events.parquet"
    )
    file_row_counts = []
    original_reset = AuditStore.reset

    def capture_row_counts_and_reset(store):
        data_files = list_data_files(tmp_path / "store" / "audit_events.parquet")
        file_row_counts.extend(pq.read_metadata(path).num_rows for path in data_files)
        original_reset(store)

    monkeypatch.setattr(AuditStore, "reset", capture_row_counts_and_reset)
    monkeypatch.setattr(jobs, "new_folder", lambda *_: str(tmp_path / "store"))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    summary_df = jobs.reset_collection(spark, data_dir).select(
        "date_hour", "hits", "last_batch_id"
    )
    assert_rows_equal(summary_df, [(at("1900-01-01"), 1, 1), (at("10:00"), 2, 1)])
    assert sum(file_row_counts) == 800_000 and max(file_row_counts) <= 250_000


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["1900-01-01", "10:00", "23:59"]), max_size=4),
        max_size=3,
    )
)
def test_summary_is_independent_of_batch_boundaries(spark, tmp_path_factory, batches):
    summary = SummaryTable(spark, tmp_path_factory.mktemp("store"))
    for batch_id, times in reversed(list(enumerate(batches))):
        summary.add(create_trace_df(spark, map(event, times)), [batch_id])
    expected = Counter(
        at(time).replace(minute=0) for times in batches for time in times
    )
    assert_rows_equal(summary.read().select("date_hour", "hits"), expected.items())


def test_upsert_never_decreases_last_access(spark, tmp_path):
    last_access_table = LastAccessRegister(spark, tmp_path)
    last_access_table.start_from(
        make_df(spark, "stored_summary", [hour(login_name=name) for name in "abcd"])
    )
    time_by_login = {"a": "11:30", "b": "10:59", "c": "09:00", "e": "08:15"}
    events_df = create_trace_df(
        spark, [event(time, login_name=name) for name, time in time_by_login.items()]
    )
    expected_hours = list(map(at, ["11:00", "10:00", "10:00", "10:00", "08:00"]))

    for expected_outcomes in (
        ["updated", "kept", "kept", "kept", "inserted"],
        ["kept"] * 5,
    ):
        last_access_table.upsert(events_df)
        actual_df = last_access_table.read().select(
            "login_name", "last_access", "outcome"
        )
        assert_rows_equal(actual_df, zip("abcde", expected_hours, expected_outcomes))


def test_merge_on_read_table_writes_only_deltas_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LAYERS", 3)
    schema = "name string, hits bigint"
    table = stored.MergeOnReadTable(spark, tmp_path, "totals", schema, rollup.sum_hits)
    update_df = make_df(spark, schema, [("a", 1)])
    table.merge(make_df(spark, schema, [("a", 10), ("b", 20)]), [1])
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        table.merge(update_df, [2])
        (delta_file,) = list_data_files(tmp_path) - files_before
    assert (
        all(path.exists() for path in files_before)
        and pq.read_metadata(delta_file).num_rows == 1
    )

    for batch_id, failing_call in [(3, 1), (4, 2)]:
        with stopped_at(Journal, "write", failing_call):
            table.merge(update_df, [batch_id])
        table.merge(update_df, [batch_id])
        assert_rows_equal(table.read(), [("a", 9 + batch_id), ("b", 20)])
    assert {path.parent.name for path in list_data_files(tmp_path)} == {"layer=0"}


def test_warns_on_additional_file_for_imported_batch(spark, tmp_path, caplog):
    audit = AuditTable(spark, tmp_path)
    assert [
        audit.append(create_trace_df(spark, FIRST_BATCH[:1])) for _ in range(2)
    ] == [1, 0]
    assert "other rows" not in caplog.text
    assert [
        audit.append(create_trace_df(spark, rows))
        for rows in (FIRST_BATCH[1:2], FIRST_BATCH + SECOND_BATCH)
    ] == [0, 3]
    assert caplog.text.count("Batches [1] were imported with other rows") == 2


def test_failed_backfill_resumes_after_last_committed_chunk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("auditloom.collection.audit.RUN_ROWS", 2)
    batch_ids = [1, 2, 3, 3, 3, 4, 5]
    backlog_df = create_trace_df(
        spark, [event(batch_id=batch_id) for batch_id in batch_ids]
    )
    with stopped_at(Journal, "write", 2):
        AuditTable(spark, tmp_path).append(backlog_df)
    first_chunk_files = list_data_files(
        tmp_path / "audit_events.parquet" / "first_id=1"
    )

    audit = AuditTable(spark, tmp_path)
    assert audit.append(backlog_df) == 5
    assert_rows_equal(
        audit.read().select("id", "batch_id"), enumerate(batch_ids, start=1)
    )
    assert {
        path.parent.name[-1] for path in list_data_files(tmp_path) - first_chunk_files
    } == {"3", "6"}


@pytest.mark.parametrize("note", [1, 2, 3])
def test_expiry_recovers_from_failure_and_preserves_ids_summary_and_unsummarized_rows(
    spark, tmp_path, note
):
    store = AuditStore(spark, tmp_path)
    cutoff = at("11:00")
    unsummarized = [event("09:00", batch_id=3)]
    for batch in (FIRST_BATCH, SECOND_BATCH):
        store.collect(create_trace_df(spark, batch))
    store.audit.append(create_trace_df(spark, unsummarized))
    with stopped_at(Journal, "write", note):
        store.expire(cutoff)

    daily_counts_df = jobs.expire_store(spark, tmp_path, cutoff=cutoff)
    assert_rows_equal(
        daily_counts_df, [(at("1900-01-01").date(), 1, 0, 1), (cutoff.date(), 4, 2, 5)]
    )
    paths_before = set(tmp_path.rglob("*"))
    assert store.expire(cutoff) == 0 and set(tmp_path.rglob("*")) == paths_before

    assert (
        store.collect(
            create_trace_df(
                spark, [*FIRST_BATCH, *SECOND_BATCH, *unsummarized, event(batch_id=4)]
            )
        )
        == 1
    )
    assert_rows_equal(
        store.audit.read().select("id", "batch_id"), [(3, 1), (7, 3), (8, 4)]
    )
    reconciliation_df = store.daily_balance(make_df(spark, "stored_summary", []))
    assert reconciliation_df.filter("audit_rows != summary_hits").isEmpty()


def test_expiry_rewrites_files_individually_and_preserves_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("auditloom.collection.audit.TASK_ROWS", 20)
    edge_cases = [
        event("09:00"),
        event("11:00", login_name=None, text_data=None),
        event(None),
    ]
    edge_cases += [
        event("12:00", host_name="", application_name=None),
        event("1900-01-01"),
    ]
    edge_cases *= 10 * spark.sparkContext.defaultParallelism
    audit = AuditTable(spark, tmp_path)
    cutoff = at("11:00")
    audit.append(
        create_trace_df(
            spark, [row | {"source_seq": i} for i, row in enumerate(edge_cases)] * 2
        )
    )
    expected = collect_sorted_rows(audit.read().filter("hour(start_time) >= 11"))
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")

    assert audit.expire(cutoff, frozenset([1])) == len(expected) > 0
    assert collect_sorted_rows(audit.read()) == expected
    for path in list_data_files(tmp_path / "audit_events.parquet"):
        ids = pq.read_table(path)["id"].to_pylist()
        assert len(ids) <= 20 and ids == sorted(ids)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_site_cycle_assigns_batch_ids_and_imports_each_file_once(
    spark, tmp_path, caplog
):
    source_dir = tmp_path / "in box[1]"
    site_config = SiteConfig(tracer="Probe", admin_databases=["Ours"])
    source_dir.mkdir()
    audit_settings = [*INFRASTRUCTURE_SETTINGS, (TRACE_PATH, str(source_dir))]
    store_dir = write_tables(tmp_path / "store", audit_settings=audit_settings)

    def export_events(*events):
        write_export(
            create_trace_df(spark, events).drop("batch_id"),
            str(source_dir / "day"),
            "csv",
        )

    def run_cycle():
        return jobs.site_collection_cycle(
            spark, store_dir, file_format="csv", site=site_config
        ).first()

    export_events()
    assert run_cycle() == (0, 0)
    export_events(event(application_name="Tracer"), event(application_name="PROBE"))
    (source_dir / "unfinished.csv.tmp").write_text("source_seq")
    assert [run_cycle(), run_cycle()] == [
        (1, 1),
        (1, 0),
    ] and "unfinished.csv.tmp" in caplog.text

    export_events(
        event("11:00", database_name="ours"), event(database_name="Audit_Store")
    )
    for failure_point in [(Journal, "write"), (SummaryTable, "add")]:
        with stopped_at(*failure_point):
            run_cycle()
    assert run_cycle() == (2, 0)
    assert_rows_equal(
        jobs.collected_batches(spark, store_dir, site=site_config),
        [
            (1, at("10:00"), 1, 1, 1, 2),
            (2, at("10:00"), 1, 2, 2, 2),
            (2, at("11:00"), 1, 3, 3, 0),
        ],
    )
