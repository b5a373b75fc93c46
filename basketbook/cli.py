"""CLI entry point: `python -m basketbook <job> <source> [--target FOLDER] [--set NAME=VALUE]`."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
import typing
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from types import NoneType, UnionType
from typing import Any

from basketbook.jobs import Job, discover_jobs
from basketbook.session import start_session
from basketbook.sources.stored import publish

_PARSERS = {
    dt.date: dt.date.fromisoformat,
    bool: lambda value: {"true": True, "false": False}[str(value).lower()],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, or list all jobs if none is given."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    jobs = discover_jobs()
    if options.job is None:
        print(_format_job_list(jobs))
        return
    if options.job not in jobs:
        parser.error(
            f"there is no job {options.job}; run without arguments for the list"
        )
    if options.source is None:
        parser.error("a job needs its source")
    job = jobs[options.job]
    try:
        job_kwargs = parse_job_arguments(
            job, _load_settings(options.settings, options.set)
        )
    except (OSError, ValueError, TypeError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    accepts_target = "target" in inspect.signature(job).parameters
    if accepts_target and options.target:
        job_kwargs["target"] = options.target
    result = job(
        start_session(f"basketbook {options.job}"), options.source, **job_kwargs
    )
    if options.target and not accepts_target:
        result = publish(result, options.target, options.job)
    if options.show:
        result.show(options.show, truncate=40)


def parse_job_arguments(job: Job, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Convert JSON or string settings to the types of a job's optional parameters."""
    params = list(inspect.signature(job).parameters.values())[2:]
    return _convert_settings(
        settings, typing.get_type_hints(job), {p.name: p.default for p in params}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "basketbook", description="Run a job, or list all jobs."
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?", help="the folder of the source tables")
    parser.add_argument(
        "--target", help="the folder in which the job's tables are kept"
    )
    parser.add_argument("--settings", type=Path, help="a JSON file of job parameters")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one job parameter, such as tax.standard_rate=22",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return parser


def _format_job_list(jobs: Mapping[str, Job]) -> str:
    lines, module = [], None
    for name, job in jobs.items():
        if job.__module__ != module:
            module = job.__module__
            lines.append(f"\n{module}")
        lines.append(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines).lstrip()


def _load_settings(path: Path | None, overrides: Sequence[str]) -> dict[str, Any]:
    settings = json.loads(path.read_text("utf-8"), parse_float=str) if path else {}
    for override in overrides:
        dotted_key, separator, value = override.partition("=")
        if not separator:
            raise ValueError(f"{override!r} is not of the form NAME=VALUE")
        *parents, name = dotted_key.split(".")
        section = settings
        for parent in parents:
            section = section.setdefault(parent, {})
        section[name] = value
    return settings


def _convert_settings(
    settings: Mapping[str, Any],
    type_hints: Mapping[str, Any],
    defaults: Mapping[str, Any],
) -> dict[str, Any]:
    if not isinstance(settings, Mapping) or settings.keys() - defaults.keys():
        raise ValueError(
            f"cannot set {settings!r}; the names are: {', '.join(defaults) or 'none'}"
        )
    return {
        name: _convert_setting(value, type_hints[name], defaults[name])
        for name, value in settings.items()
    }


def _convert_setting(value: Any, target_type: Any, default: Any = None) -> Any:
    """Convert a setting to `target_type`. Omitted dataclass fields fall back to `default`."""
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if origin is UnionType:
        inner_type = next(arg for arg in type_args if arg is not NoneType)
        return None if value is None else _convert_setting(value, inner_type)
    if dataclasses.is_dataclass(target_type):
        base = default or target_type()
        overrides = _convert_settings(
            value, typing.get_type_hints(target_type), vars(base)
        )
        return dataclasses.replace(base, **overrides)
    if origin is Mapping:
        entries = {type_args[0](key): entry for key, entry in dict(value).items()}
        return {
            key: _convert_setting(entry, type_args[1], default.get(key))
            for key, entry in entries.items()
        }
    if origin is tuple:
        items = value.split(",") if isinstance(value, str) else value
        return tuple(_convert_setting(item, type_args[0]) for item in items)
    try:
        return _PARSERS.get(target_type, target_type)(value)
    except (ArithmeticError, KeyError, TypeError, ValueError):
        type_name = "number" if target_type is Decimal else target_type.__name__
        raise ValueError(f"{value!r} is not a valid {type_name}") from None
