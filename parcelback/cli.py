"""Run any job from the command line: `python -m parcelback JOB DATA_DIR [--output DIR] [--set NAME=VALUE]`."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from importlib import import_module
from types import ModuleType

from parcelback import plans, streaming
from parcelback.session import build_session
from parcelback.sources.sinks import COMPRESSION


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return a module's jobs by name: the public functions it defines that take `spark` and `data_dir` first."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def _get_default_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _parse_option_value(raw_value: str, default: object) -> object:
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    try:
        return raw_value if isinstance(default, str) else json.loads(raw_value)
    except json.JSONDecodeError:
        if default is None:
            return raw_value
        raise ValueError(f"{raw_value!r} is not a value like {default!r}") from None


def parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` and `name.field=value` into keyword arguments for `job`. Values are JSON, strings or dates."""
    defaults = _get_default_options(job)
    options = {}
    field_overrides = defaultdict(dict)
    for assignment in assignments:
        path, _, raw_value = assignment.partition("=")
        name, _, field = path.partition(".")
        default = defaults.get(name)
        if is_dataclass(default) and field in vars(default):
            field_overrides[name][field] = _parse_option_value(
                raw_value, getattr(default, field)
            )
        elif name in defaults and not field and not is_dataclass(default):
            options[name] = _parse_option_value(raw_value, default)
        else:
            raise ValueError(f"{job.__name__} has no option {path}")
    return options | {
        name: replace(defaults[name], **changes)
        for name, changes in field_overrides.items()
    }


def _build_parser(
    jobs: Mapping[str, Callable], program: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            epilog="\n".join(
                f"{option} = {default!r}"
                for option, default in _get_default_options(job).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job, output=None)
        command.add_argument("data_dir", help="the folder of input tables")
        if "output_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--output",
                help="the folder for the job's tables, reports and checkpoints",
            )
        command.add_argument(
            "--result",
            help="a new folder for the returned rows; without it the first are shown",
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="an option listed below",
        )
        command.add_argument(
            "--master", help="the Spark master, when not run through spark-submit"
        )
    return parser


def run_cli(
    jobs: Mapping[str, Callable],
    program: str,
    description: str,
    argv: Sequence[str] | None,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser(jobs, program, description)
    args = parser.parse_args(argv)
    try:
        options = parse_options(args.job, args.set)
    except ValueError as error:
        parser.error(str(error))
    if args.output:
        options["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelback").setLevel(logging.INFO)
    result = args.job(build_session(args.master), args.data_dir, **options)
    if args.result:
        result.write.parquet(args.result, compression=COMPRESSION)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    run_cli(
        discover_jobs(),
        "parcelback",
        "Features and return models for order logs.",
        argv,
    )
