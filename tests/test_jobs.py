"""Compare jobs with their reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from inspect import signature
from pathlib import Path

import pytest

from auditloom.cli import discover_jobs
from auditloom.plain_sql import load_sql_query
from tests.compare import assert_matches_sql, physical_plan


def requires_only_data_dir(job):
    parameters = signature(job).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


JOBS = {
    name: job for name, job in discover_jobs().items() if requires_only_data_dir(job)
}
SHARED_SQL_BY_JOB = {
    "hourly_collection_cycle": ("collection", "collected_summary"),
    "stream_summary": ("collection", "collected_summary"),
}
SQL_BY_JOB = SHARED_SQL_BY_JOB | {
    name: (package, name)
    for name, job in JOBS.items()
    for package in [job.__module__.split(".")[1]]
    if (files("auditloom") / package / "sql" / f"{name}.sql").is_file()
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    def run_and_compare(data_dir):
        try:
            result_df = JOBS[name](spark, data_dir)
            assert_matches_sql(result_df, load_sql_query(*SQL_BY_JOB[name]), data_dir)
        except Exception as error:
            error.add_note(f"Data folder: {data_dir}")
            raise
        return result_df

    # These small datasets leave most cores idle, so run them concurrently. Streaming and
    # SQL view jobs must run serially because they share SparkSession state.
    run_serially = name.startswith(("stream_", "sql_"))
    with ThreadPoolExecutor(1 if run_serially else 3) as pool:
        *results, _ = pool.map(run_and_compare, [sample_dir, awkward_dir, empty_dir])
    for plan in map(physical_plan, results):
        assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
def test_job_without_sql_accepts_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()


def test_readme_job_descriptions_match_help_text():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in discover_jobs().items():
        markdown_summary = job.__doc__.splitlines()[0].replace("``", "`")
        assert f"| `{name}` | {markdown_summary} |" in readme
