"""Tests that streams match batch results regardless of file splits, arrival order or restarts."""

import os
import random
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from auditloom.plain_sql import load_sql_query
from auditloom.sources.exports import write_export
from auditloom.sources.journal import Journal
from auditloom.sources.tables import Tables, get_table_path
from auditloom.streaming import jobs
from auditloom.streaming.base import Intake
from auditloom.streaming.collection import Ingest
from auditloom.streaming.counts import HourlyCounts
from tests.builders import make_arrow_table, at, event, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.failures import stopped_at


class StreamHarness:
    """A source directory and a store shared across successive runs of a streaming job."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.path = folder / "inbox"
        self.store_dir = str(folder / "store")
        self.path.mkdir()
        self._delivered = 0

    def deliver(self, table):
        self._delivered += 1
        path = self.path / f"{self._delivered}.parquet"
        pq.write_table(table, path)
        return path

    def deliver_events(self, *times):
        return self.deliver(make_arrow_table("trace_events", map(event, times)))

    def drain(self, job, data_dir="unused", **source_options):
        source_options = Intake(source_dir=str(self.path), **source_options)
        return job(
            self.spark, data_dir, store_dir=self.store_dir, intake=source_options
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (jobs.stream_ingest, "trace_events", ("streaming", "ingested_events")),
        (jobs.stream_summary, "trace_events", ("collection", "collected_summary")),
        (
            jobs.stream_hourly_counts,
            "trace_events",
            ("streaming", "stream_hourly_counts"),
        ),
        (jobs.stream_last_access, "trace_events", ("streaming", "stream_last_access")),
        (
            jobs.stream_login_sessions,
            "trace_events",
            ("streaming", "stream_login_sessions"),
        ),
        (
            jobs.stream_idle_database_alerts,
            "trace_events",
            ("streaming", "stream_idle_database_alerts"),
        ),
        (
            jobs.stream_toxic_plan_watch,
            "query_stats",
            ("streaming", "stream_toxic_plan_watch"),
        ),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    inbox, awkward_dir, job, table, statement
):
    rows = pq.read_table(get_table_path(awkward_dir, table))
    shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
    first, second, third = (
        rows.take(shuffled_indices[offset::3]) for offset in range(3)
    )

    inbox.deliver(first)
    inbox.drain(job, awkward_dir)
    for chunk in (second, rows.slice(0, 0), third):
        inbox.deliver(chunk)
    result = inbox.drain(job, awkward_dir, files_per_cycle=1)
    assert not result.isEmpty()
    assert_matches_sql(result.drop("cycle_id"), load_sql_query(*statement), awkward_dir)


@pytest.mark.parametrize("note", [1, 2])
def test_summary_retry_is_idempotent_after_failure_between_writes(
    spark, inbox, tmp_path, note
):
    data_dir = write_tables(tmp_path / "data", stored_summary=[])
    inbox.deliver_events("10:00")
    inbox.drain(jobs.stream_summary, data_dir)
    inbox.deliver_events("10:30", "10:40")
    with stopped_at(Journal, "write", note):
        inbox.drain(jobs.stream_summary, data_dir)

    assert_rows_equal(inbox.drain(jobs.stream_summary, data_dir).select("hits"), [(3,)])
    audit_df = spark.read.parquet(f"{inbox.store_dir}/summary/audit_events.parquet")
    assert_rows_equal(audit_df.select("cycle_id"), [(1,), (2,), (2,)])


def test_peak_hits_accumulate_across_micro_batches_after_failure_between_table_writes(
    inbox,
):
    inbox.deliver_events("10:00", "10:10", "11:00", "11:10", "11:20")
    inbox.drain(jobs.stream_last_access)
    inbox.deliver_events("10:20", "10:30")
    with stopped_at(Journal, "write", 3):
        inbox.drain(jobs.stream_last_access)
    (access_path,) = inbox.drain(jobs.stream_last_access).collect()
    assert access_path[4:] == (at("10:00"), at("11:00"), 7, 4)


def test_late_event_merges_sessions_across_midnight(inbox):
    inbox.deliver_events("2024-03-09 23:40", "2024-03-10 00:40", "2025-01-01")
    assert inbox.drain(jobs.stream_login_sessions).count() == 3
    inbox.deliver_events("2024-03-10 00:10")
    assert_rows_equal(
        inbox.drain(jobs.stream_login_sessions).drop("host_name", "login_name"),
        [
            (at("2024-03-09 23:40"), at("2024-03-10 00:40"), 3),
            (at("2025-01-01"), at("2025-01-01"), 1),
        ],
    )


def test_closed_window_is_emitted_once_and_drops_late_events(inbox):
    def process_events(*times):
        inbox.deliver_events(*(f"2024-03-10 {time}" for time in times))
        counts = inbox.drain(jobs.stream_closed_hour_counts).collect()
        return sorted(
            (row.window_start.hour, row.window_end.hour, row.hits) for row in counts
        )

    assert process_events("02:15", "04:59") == []
    assert process_events("02:45", "05:00") == [(2, 3, 2)]
    assert process_events("02:50", "03:30", "07:00") == [
        (2, 3, 2),
        (3, 4, 1),
        (4, 5, 1),
    ]


def test_closed_hour_counts_match_watermark_simulation(inbox):
    rng = random.Random(9)
    one_hour = timedelta(hours=1)
    counts, watermark = Counter(), at("1970-01-01")
    for batch_index in range(4):
        now = at("2024-03-09 22:00") + 2 * batch_index * one_hour
        times = [
            at("1900-01-01"),
            *(now - rng.random() * 6 * one_hour for _ in range(80)),
        ]
        accesses = [
            (time, rng.choice([None, "", "Shop ", "shop"])) for time in times * 2
        ]
        events = [
            event(start_time=time, application_name=name) for time, name in accesses
        ]
        inbox.deliver(
            make_arrow_table(
                "trace_events", [*events, event(None), event(database_id=1)]
            )
        )

        for time, name in accesses:
            start = time.replace(minute=0, second=0, microsecond=0)
            if start + one_hour > watermark:
                counts[start, start + one_hour, "sales", "shop" if name else ""] += 1
        watermark = max(watermark, max(times) - 2 * one_hour)
        expected = [(*key, hits) for key, hits in counts.items() if key[1] <= watermark]
        assert_rows_equal(inbox.drain(jobs.stream_closed_hour_counts), expected)


def test_future_dated_events_are_quarantined_without_advancing_watermark(inbox, caplog):
    inbox.deliver_events("10:00", "2999-01-01")
    assert inbox.drain(jobs.stream_closed_hour_counts).isEmpty()
    inbox.deliver_events("10:30", "13:00")
    counts = inbox.drain(jobs.stream_closed_hour_counts)
    assert_rows_equal(counts.select("window_start", "hits"), [(at("10:00"), 2)])
    quarantined_df = jobs.future_dated_events(inbox.spark, inbox.store_dir)
    assert_rows_equal(quarantined_df, [event("2999-01-01").values()])
    assert "1 events dated in the future" in caplog.text


@pytest.mark.parametrize(
    ("job", "table", "file_format"),
    [
        (jobs.stream_hourly_counts, "trace_events", "csv"),
        (jobs.stream_toxic_plan_watch, "query_stats", "json"),
    ],
)
def test_streams_read_text_exports(spark, inbox, awkward_dir, job, table, file_format):
    write_export(Tables(spark, awkward_dir)[table], str(inbox.path), file_format)
    result = inbox.drain(job, awkward_dir, file_format=file_format)
    assert_matches_sql(result, load_sql_query("streaming", job.__name__), awkward_dir)


def test_stream_pushes_down_filters_and_prunes_columns(spark, inbox, capsys):
    inbox.deliver_events("10:00")
    query = HourlyCounts(spark, inbox.store_dir).start(
        Intake(source_dir=str(inbox.path))
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(database_id)" in plan
    assert "text_data" not in plan


def test_ingests_file_with_old_modification_time(inbox):
    inbox.deliver_events("10:00")
    inbox.drain(jobs.stream_ingest)
    os.utime(inbox.deliver_events("11:00"), (10**9, 10**9))
    assert inbox.drain(jobs.stream_ingest).count() == 2


def test_processing_time_trigger_ingests_files_as_they_arrive(spark, inbox):
    job = Ingest(spark, inbox.store_dir)
    query = job.start(Intake(source_dir=str(inbox.path), every="200 milliseconds"))
    try:
        for cycle_id in (1, 2):
            inbox.deliver_events("10:00")
            query.processAllAvailable()
            assert_rows_equal(
                job.result().select("cycle_id"), zip(range(1, cycle_id + 1))
            )
    finally:
        query.stop()


def test_processed_files_are_archived_only_when_configured(inbox, tmp_path, configure):
    configure({"spark.sql.streaming.fileSource.cleaner.numThreads": "0"})
    source_files = [inbox.deliver_events("10:00") for _ in range(2)]
    inbox.drain(jobs.stream_ingest, files_per_cycle=1)
    assert all(path.exists() for path in source_files)

    inbox.deliver_events("11:00")
    inbox.deliver_events("12:00")
    audit_df = inbox.drain(
        jobs.stream_ingest, files_per_cycle=1, archive_dir=str(tmp_path / "archive")
    )
    archived = list((tmp_path / "archive").rglob("*.parquet"))
    assert (
        archived
        and len(archived) + len(list(inbox.path.iterdir())) == audit_df.count() == 4
    )
