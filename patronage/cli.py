"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from patronage.jobs import JOB_PACKAGES, discover_jobs
from patronage.runtime import build_session
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


_ARGUMENT_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    Sequence: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat},
    Mapping: {"nargs": "+", "action": _KeyValueAction, "metavar": "NAME=VALUE"},
}


def build_parser(modules: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronage", description="Customer value analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--result-dir",
            help="store the returned table here instead of showing its first rows",
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kind = parameter.annotation
    if kind is Settings:
        subparser.add_argument("--settings", type=Path, help="a TOML file of settings")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="one setting, as TOML",
        )
    elif parameter.name != "spark":
        kind = _unwrap_optional(kind)
        # Require output_dir: a temporary directory is fine for library calls, but CLI results should be easy to find.
        required = (
            parameter.default is parameter.empty or parameter.name == "output_dir"
        )
        kwargs = _ARGUMENT_KWARGS_BY_TYPE.get(kind) or _ARGUMENT_KWARGS_BY_TYPE.get(
            get_origin(kind), {"type": kind}
        )
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, required=required, default=parameter.default, **kwargs
        )


def _unwrap_optional(kind: type) -> type:
    return get_args(kind)[0] if isinstance(kind, UnionType) else kind


def apply_overrides[T](settings: T, overrides: Mapping[str, object]) -> T:
    """Return a copy of the settings with overrides applied. Nested settings are merged; mappings are replaced."""
    field_types = {
        field.name: _unwrap_optional(field.type) for field in fields(settings)
    }
    if unknown_keys := sorted(overrides.keys() - field_types.keys()):
        raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
    changes = {
        name: _convert_setting(name, value, field_types[name], getattr(settings, name))
        for name, value in overrides.items()
    }
    return replace(settings, **changes)


def _convert_setting(
    name: str, value: object, kind: type, current: object = None
) -> object:
    """Convert a TOML value to the setting's declared type."""
    if is_dataclass(kind) and isinstance(value, Mapping):
        return apply_overrides(current or kind(), value)
    if get_origin(kind) is Mapping and isinstance(value, Mapping):
        key_type, item_type = get_args(kind)
        return {
            key_type(key): _convert_setting(name, item, item_type)
            for key, item in value.items()
        }
    if get_origin(kind) is tuple:
        return tuple(value) if isinstance(value, list) else (value,)
    if not get_origin(kind) and isinstance(
        value, int | float if kind is float else kind
    ):
        return value
    raise ValueError(f"The setting {name} cannot be {value!r}")


def _read_settings(path: Path | None, assignments: Sequence[str]) -> Settings:
    settings = (
        apply_overrides(DEFAULTS, tomllib.loads(path.read_text())) if path else DEFAULTS
    )
    return apply_overrides(settings, tomllib.loads("\n".join(assignments)))


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_PACKAGES
) -> None:
    parser = build_parser(modules)
    arguments = vars(parser.parse_args(argv))
    name, master, result_dir = (
        arguments.pop(key) for key in ("job", "master", "result_dir")
    )
    if "settings" in arguments:
        try:
            arguments["settings"] = _read_settings(
                arguments["settings"], arguments.pop("set")
            )
        except (OSError, ValueError) as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    spark = build_session(master)
    result = discover_jobs(modules)[name](spark, **arguments)
    if result_dir:
        Output(spark, result_dir).write_table(name, result)
    else:
        result.show(truncate=False)
