"""Tests for exports, snapshots, bulk copies and scratch space."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from auditloom.collection.store import AuditStore
from auditloom.sources import copying, exports, files, jobs, snapshots
from auditloom.sources.journal import Journal, Progress
from auditloom.sources.schemas import conform_to_schema
from auditloom.sources.scratch import Scratch, materialize, new_folder
from auditloom.sources.tables import Tables, get_table_path
from tests.builders import at, event, make_df, hour, write_tables
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.failures import stopped_at

# Synthetic fragments that exercise quoting, escaping and encoding in text formats.
EDGE_CASE_STRINGS = [
    *'"\\,\r\n \t#é📦a\x00\x1a\x85\u2028\ufeff',
    '""',
    '\\"',
    "\r\n",
    "null",
    "\\N",
]


def make_edge_case_events(count):
    rng = random.Random(5)

    def make_text():
        return rng.choice(
            [None, *["".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(5)))] * 6]
        )

    times = [
        None,
        datetime(1900, 1, 1),
        at("2024-03-10 02:30"),
        at("2024-11-03 01:30:00.000001"),
    ]
    string_cols = (
        "host_name",
        "application_name",
        "login_name",
        "database_name",
        "text_data",
    )

    def make_event(seq):
        values = {name: make_text() for name in string_cols}
        values |= {
            "database_id": rng.choice([None, 5]),
            "start_time": rng.choice(times),
        }
        return tuple(event(source_seq=seq, spid=None, **values).values())

    return list(map(make_event, range(count)))


@pytest.mark.parametrize("file_format", exports.FORMATS)
def test_exports_round_trip_across_multiple_files(spark, tmp_path, file_format):
    events = make_edge_case_events(3000) + [(0, 1, *[None] * 7, "x" * 100_000)] * 2
    export_dir = str(tmp_path / "exports")
    exports.write_export(
        make_df(spark, "trace_events", events), export_dir, file_format, 120
    )
    assert len(list(Path(export_dir).glob("part-*"))) > 25

    loaded_df, rejected_df = exports.load_trace_exports(
        spark, export_dir, tmp_path / "store"
    )
    assert_rows_equal(loaded_df, events)
    assert rejected_df.isEmpty()
    assert_rows_equal(
        exports.read_export(spark.read, "trace_events", export_dir, file_format), events
    )


def test_reads_external_exports_and_logs_corrupt_records(spark, tmp_path, caplog):
    export_dir = tmp_path / "exports" / "monday"
    export_dir.mkdir(parents=True)
    header = ",".join(event())
    # The second record of each file is corrupted on purpose.
    (export_dir / "a.csv").write_bytes(
        f'{header}\r\n1,1,h,"",,d,5,,2025-01-06 10:00:00.5,t\r\nx,1,h,,,d,5,,,t\r\n'.encode()
    )
    (export_dir / "b.jsonl.gz").write_bytes(
        gzip.compress(b'{"source_seq":2}\n{"source_seq":')
    )

    events = jobs.read_trace_exports(
        spark, str(export_dir.parent), store_dir=tmp_path, crlf=True
    )
    csv_row = (
        1,
        1,
        "h",
        "",
        None,
        "d",
        5,
        None,
        at("10:00") + timedelta(seconds=0.5),
        "t",
    )
    assert_rows_equal(events, [csv_row, (2, *[None] * 9)])
    assert "2 unreadable trace records" in caplog.text


def test_reads_each_file_once_and_reports_unsupported_extensions(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "G.CSV").write_text(",".join(event()) + "\n0" + "," * 9 + "\n")
    (export_dir / "a.Json.GZ").write_bytes(gzip.compress(b'{"source_seq":1}'))
    filenames = [
        "b.JSON",
        "c.ndjson",
        "d.csv.json",
        "e.json.bak",
        "f.json.tmp",
        "notes",
    ]
    for seq, name in enumerate(filenames, start=2):
        (export_dir / name).write_text(f'{{"source_seq":{seq}}}')

    events, rejected_df = exports.load_trace_exports(
        spark, str(export_dir), tmp_path / "store"
    )
    assert_rows_equal(events.select("source_seq"), zip(range(5)))
    assert sorted(Path(path).name for path, _ in rejected_df.collect()) == filenames[3:]


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    (tmp_path / "moves.csv").write_text("target_fqdn,source_fqdn\nnew,old\n")
    with pytest.raises(Exception, match="header does not conform"):
        exports.read_export(spark.read, "host_map", str(tmp_path), "csv").collect()


@pytest.mark.parametrize("file_format", exports.FORMATS)
def test_snapshot_round_trip_preserves_rows_and_types(
    spark, tmp_path, awkward_dir, file_format
):
    originals = Tables(spark, awkward_dir)
    for name in snapshots.SNAPSHOT_TABLES:
        exports.write_export(originals[name], str(tmp_path / name), file_format)
    loaded = snapshots.load_snapshots(
        spark, tmp_path, tmp_path / "data", file_format=file_format
    )
    for name, df in loaded.items():
        assert df.dtypes == originals[name].dtypes
        assert collect_sorted_rows(df) == collect_sorted_rows(originals[name])


def test_conforms_external_rows_to_declared_schema(spark):
    external_df = make_df(
        spark, "extra int, Plan_Handle string, SESSION_ID int", [(1, "0x0aFF", 51)]
    )
    requests = conform_to_schema(external_df, "exec_requests")
    assert requests.dtypes == [("session_id", "bigint"), ("plan_handle", "binary")]
    assert_rows_equal(requests, [(51, b"\x0a\xff")])


def test_profile_computes_exact_counts_without_normalizing_values(spark):
    names = make_df(spark, "name string", zip(["a", "a", "A", "a ", "", None]))
    profile = snapshots.profile_tables({"names": names, "nothing": names.limit(0)})
    assert_rows_equal(
        profile, [("names", "name", 6, 1, 4), ("nothing", "name", 0, 0, 0)]
    )


@pytest.fixture
def source_dir(tmp_path):
    events = [event(), event(), event(None, text_data=None)]
    return write_tables(
        tmp_path / "source", trace_events=events, stored_summary=[hour()], host_map=[]
    )


def test_tables_are_copied_skipped_excluded_or_replaced(spark, tmp_path, source_dir):
    original_files = {path: path.read_bytes() for path in Path(source_dir).iterdir()}
    target_dir = write_tables(tmp_path / "target", stored_summary=[])

    report = jobs.copy_tables(
        spark, source_dir, target_dir=target_dir, exclude=["host_map"]
    )
    assert_rows_equal(
        report,
        [
            ("host_map", "excluded", 0, None),
            ("stored_summary", "skipped", 1, 0),
            ("trace_events", "copied", 3, 3),
        ],
    )
    report = jobs.copy_tables(
        spark, source_dir, target_dir=target_dir, names=["stored_summary"], replace=True
    )
    assert_rows_equal(report, [("stored_summary", "replaced", 1, 1)])

    target_df, source_df = (
        spark.read.parquet(get_table_path(d, "trace_events"))
        for d in (target_dir, source_dir)
    )
    assert (target_df.schema, collect_sorted_rows(target_df)) == (
        source_df.schema,
        collect_sorted_rows(source_df),
    )
    assert {
        path: path.read_bytes() for path in Path(source_dir).iterdir()
    } == original_files


def test_rerun_completes_partial_table_copy(spark, tmp_path, source_dir):
    target = tmp_path / "target"
    copying.copy_tables(spark, source_dir, target, exclude=["trace_events"])
    with stopped_at(copying, "replace_table"):
        copying.copy_tables(spark, source_dir, target)
    write_tables(target, trace_events=[event()])

    statuses = copying.copy_tables(spark, source_dir, target)
    assert statuses == {
        "host_map": "skipped",
        "stored_summary": "skipped",
        "trace_events": "copied",
    }
    assert Tables(spark, target)["trace_events"].count() == 3


def test_copy_rejects_target_paths_that_resolve_within_source(
    spark, tmp_path, source_dir
):
    (tmp_path / "link").symlink_to(source_dir)
    equivalent_paths = [
        source_dir + "/",
        f"file://{source_dir}",
        f"{source_dir}/../source",
        tmp_path / "link",
    ]
    for target_dir in [*equivalent_paths, f"{source_dir}/trace_events.parquet/copy"]:
        with pytest.raises(ValueError, match="apart from the source"):
            copying.copy_tables(spark, source_dir, target_dir, replace=True)
    with pytest.raises(FileNotFoundError, match="no table ../other"):
        copying.copy_tables(spark, source_dir, source_dir + "2", ["../other"])


def test_collection_resumes_in_copied_store(spark, tmp_path):
    events = make_df(
        spark, "trace_events", [event(batch_id=n, source_seq=n) for n in (1, 2, 3)]
    )
    source_store = AuditStore(spark, tmp_path / "old")
    source_store.collect(events.filter("batch_id = 1"))
    source_store.audit.append(
        events.filter("batch_id = 2")
    )  # imported but not yet summarized
    copying.copy_tables(spark, tmp_path / "old", tmp_path / "new")

    target_store = AuditStore(spark, tmp_path / "new")
    assert target_store.collect(events) == 1
    assert_rows_equal(
        target_store.audit.read().select("id", "batch_id"), [(1, 1), (2, 2), (3, 3)]
    )
    assert_rows_equal(target_store.summary.read(), [hour(hits=3).values()])


def test_journal_read_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    assert journal.read() == Progress()
    for seq in range(1, 11):
        progress = Progress(frozenset([-1, 3, 4, 5, 100 + seq]), frozenset([7]), seq)
        journal.write(progress)
        assert (len(journal), journal.read()) == (seq, progress)
    assert [entry.last_id for entry in journal.newest_first()] == list(range(10, 0, -1))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text(spark, tmp_path / "note", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, tmp_path / "note", "second")
    assert files.read_text(spark, tmp_path / "note") == "first"


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        temp_file = scratch.table(spark.range(3)).inputFiles()[0]
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in temp_file
    assert not files.exists(spark, temp_file)
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "store")
