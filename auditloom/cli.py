"""Command-line interface: each job is a subcommand whose keyword-only parameters are options."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from types import NoneType, UnionType
from typing import NamedTuple, get_args, get_origin

from pyspark.sql import DataFrame

from auditloom.collection import jobs as collection_jobs
from auditloom.migration import jobs as migration_jobs
from auditloom.models import jobs as model_jobs
from auditloom.plans import jobs as plan_jobs
from auditloom.reports import jobs as report_jobs
from auditloom.session import build_session
from auditloom.sources import jobs as source_jobs
from auditloom.sources.exports import FORMATS, write_export
from auditloom.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    source_jobs,
    collection_jobs,
    streaming_jobs,
    report_jobs,
    plan_jobs,
    migration_jobs,
    model_jobs,
)


class _Option(NamedTuple):
    name: str
    kind: object
    default: object


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the ``jobs`` modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, and write its result to a new folder or show its first rows."""
    jobs = jobs or discover_jobs()
    options = _parse_args(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("auditloom").setLevel(logging.INFO)

    job = jobs[options.job]
    spark = build_session(f"auditloom {options.job}")
    result_df = job(spark, options.folder, **_build_job_kwargs(job, vars(options)))
    if options.output:
        write_export(result_df, options.output, options.output_format, append=False)
    else:
        result_df.show(options.show, truncate=60)


def _parse_args(
    argv: Sequence[str] | None, jobs: Mapping[str, Job]
) -> argparse.Namespace:
    base_parser = argparse.ArgumentParser(
        prog="auditloom", add_help=False, allow_abbrev=False
    )
    base_parser.add_argument(
        "--site", help="a TOML file with this site's defaults for any options"
    )
    base_parser.add_argument("--output", help="a new folder for the whole result")
    base_parser.add_argument("--output-format", choices=FORMATS, default="parquet")
    base_parser.add_argument(
        "--show", type=int, default=20, help="rows to show without --output"
    )

    site = _read_site_config(base_parser.parse_known_args(argv)[0].site)
    known_options = {
        option.name for job in jobs.values() for option in _iter_job_options(job)
    }
    if unknown_options := sorted(site.keys() - known_options):
        base_parser.error(
            f"the site file sets {', '.join(unknown_options)}, which no job takes"
        )

    parser = argparse.ArgumentParser(prog="auditloom")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[base_parser],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.add_argument(
            "folder", metavar=list(inspect.signature(job).parameters)[1].upper()
        )
        for option in _iter_job_options(job):
            _add_option(
                subparser,
                option._replace(default=site.get(option.name, option.default)),
            )
    return parser.parse_args(argv)


def _read_site_config(path: str | None) -> dict[str, object]:
    if path is None:
        return {}
    with open(path, "rb") as file:
        site = tomllib.load(file)
    # Convert TOML dates to strings so they are parsed like command-line values.
    return {
        name: str(value) if isinstance(value, date) else value
        for name, value in site.items()
    }


def _keyword_only_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _iter_job_options(job: Job) -> Iterator[_Option]:
    """Yield an option per keyword-only parameter, expanding dataclasses into their fields."""
    for parameter in _keyword_only_parameters(job):
        if is_dataclass(parameter.annotation):
            for field in fields(parameter.annotation):
                yield _Option(field.name, field.type, field.default)
        else:
            yield _Option(parameter.name, parameter.annotation, parameter.default)


def _add_option(parser: argparse.ArgumentParser, option: _Option) -> None:
    option_type = option.kind
    if isinstance(option_type, UnionType):
        (option_type,) = set(get_args(option_type)) - {NoneType}
    kwargs = {
        bool: {"action": argparse.BooleanOptionalAction},
        datetime: {"type": _parse_time, "metavar": "TIME"},
        Sequence: {"nargs": "*"},
        Mapping: {"nargs": "*", "type": _parse_pair, "metavar": "OLD=NEW"},
    }.get(get_origin(option_type) or option_type, {"type": option_type})
    if option.default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": option.default, "help": "default: %(default)s"}
    parser.add_argument("--" + option.name.replace("_", "-"), **kwargs)


def _build_job_kwargs(job: Job, options: Mapping[str, object]) -> dict[str, object]:
    kwargs = {}
    for parameter in _keyword_only_parameters(job):
        param_type = parameter.annotation
        if is_dataclass(param_type):
            value = param_type(
                **{field.name: options[field.name] for field in fields(param_type)}
            )
        elif get_origin(param_type) is Mapping:
            value = dict(options[parameter.name])
        else:
            value = options[parameter.name]
        kwargs[parameter.name] = value
    return kwargs


def _parse_time(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def _parse_pair(text: str) -> tuple[str, str]:
    old, new = text.split("=", 1)
    return old, new
