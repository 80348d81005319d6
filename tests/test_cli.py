"""Tests for the command-line interface."""

import re

import pytest

from auditloom import cli
from tests.builders import (
    INFRASTRUCTURE_SETTINGS,
    make_acl_entry,
    event,
    hour,
    make_share,
    write_tables,
)
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        stored_summary=[hour("2020-06-01"), hour("2020-06-01", database_name="other")],
        audit_settings=INFRASTRUCTURE_SETTINGS,
        file_shares=[make_share()],
        acl_entries=[make_acl_entry(1)],
        host_map=[("host1", "node1")],
    )


def test_every_job_has_help(capsys):
    for job_name in ["", *cli.discover_jobs()]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*job_name.split(), "--help"])
    assert "--as-of TIME" in capsys.readouterr().out


def test_prints_result_to_stdout(data_dir, capsys):
    cli.main(["access_report", data_dir, "--as-of", "2021-01-01", "--pattern", "SAL%"])
    stdout = capsys.readouterr().out
    assert "sales" in stdout and "other" not in stdout


def test_writes_result_and_fails_if_output_exists(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "plan")
    command = [
        "share_migration_plan",
        data_dir,
        "--drive-map",
        "E:=G:",
        "--output",
        output_path,
    ]
    cli.main(command)
    assert_rows_equal(
        spark.read.parquet(output_path).select("target_path"), [("G:\\data",)]
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)


def test_run_sql_queries_report_views(awkward_dir, capsys):
    query = (
        "SELECT database_name, audit_setting('SQLInstanceName') FROM unused_databases"
    )
    cli.main(["run_sql", awkward_dir, "--statement", query])
    assert re.search(r"Idle.*DB01", capsys.readouterr().out)


def test_forwards_options_to_streaming_job(data_dir, tmp_path, capsys):
    source_dir = write_tables(
        tmp_path / "inbox", trace_events=[event(login_name="from the inbox")]
    )
    cli.main(
        [
            "stream_ingest",
            data_dir,
            "--source-dir",
            source_dir,
            "--files-per-cycle",
            "1",
        ]
    )
    assert "from the inbox" in capsys.readouterr().out


def test_site_config_sets_defaults_that_cli_options_override(
    data_dir, tmp_path, capsys
):
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        'as_of = 2021-01-01\npattern = "other"\ndrive_map = { "E:" = "G:" }\n'
    )
    for options, expected, unexpected in [
        ([], "other", "sales"),
        (["--pattern=s%"], "sales", "other"),
    ]:
        cli.main(["access_report", data_dir, "--site", str(config_path), *options])
        stdout = capsys.readouterr().out
        assert expected in stdout and unexpected not in stdout

    cli.main(["share_migration_plan", data_dir, "--site", str(config_path)])
    assert "G:" in capsys.readouterr().out


def test_site_config_sets_tracer_and_admin_databases(tmp_path, capsys):
    config_path = tmp_path / "site.toml"
    config_path.write_text('tracer = "Probe"\nadmin_databases = ["Toolbox"]\n')
    data_dir = write_tables(
        tmp_path / "data",
        audit_settings=INFRASTRUCTURE_SETTINGS,
        stored_summary=[
            hour(database_name=name) for name in ("toolbox", "audit_store")
        ],
        trace_events=[event(application_name=name) for name in ("probe", "tracer")],
    )
    for job_name, expected, unexpected in [
        ("access_report", "audit_store", "toolbox"),
        ("transaction_summary", "tracer", "probe"),
        ("hourly_collection_cycle", "tracer", "probe"),
        ("stream_hourly_counts", "tracer", "probe"),
    ]:
        cli.main([job_name, data_dir, "--site", str(config_path)])
        stdout = capsys.readouterr().out
        assert expected in stdout and unexpected not in stdout


def test_rejects_unknown_site_config_key(tmp_path, capsys):
    config_path = tmp_path / "site.toml"
    config_path.write_text('as_off = "now"')
    with pytest.raises(SystemExit, match="2"):
        cli.main(["access_report", "unused", "--site", str(config_path)])
    assert "as_off" in capsys.readouterr().err
