"""Run a job or report by name: `python -m footfall daily_refresh DATA_DIR --day 2021-06-12`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from footfall.catalog import discover_runnables
from footfall.scratch import temporary_scratch
from footfall.session import build_session

_MAX_DISPLAY_CHARS = 80


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_PARSERS_BY_TYPE = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _instant,
}


def _argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the `add_argument` kwargs for a type, or `None` if it cannot be a CLI option."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) in (Callable, Mapping):
        return None
    if get_origin(annotation):
        return {"type": _PARSERS_BY_TYPE[get_args(annotation)[0]], "nargs": "+"}
    return {"type": _PARSERS_BY_TYPE[annotation]}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per runnable and an option for each of its parameters."""
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in sorted(discover_runnables().items()):
        doc = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        command.set_defaults(function=function)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--output", help="a new folder for the result; by default it is shown"
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            if kwargs := _argparse_kwargs(parameter.annotation):
                help_text = f"default: {parameter.default}"
                if _has_sample_date_default(parameter):
                    help_text = (
                        f"required with --root; in a trial run: {parameter.default}"
                    )
                flag = _flag(parameter.name)
                command.add_argument(
                    flag, default=argparse.SUPPRESS, help=help_text, **kwargs
                )
    return parser


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _has_sample_date_default(parameter: inspect.Parameter) -> bool:
    """Check if a parameter defaults to sample data dates, which production runs must not use."""
    defaults = (
        parameter.default
        if isinstance(parameter.default, tuple)
        else [parameter.default]
    )
    return any(isinstance(default, date) for default in defaults)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    function = arguments.pop("function")
    output = arguments.pop("output")
    date_params = filter(
        _has_sample_date_default, inspect.signature(function).parameters.values()
    )
    missing_flags = [
        _flag(param.name) for param in date_params if param.name not in arguments
    ]
    if missing_flags and arguments.get("root"):
        parser.error(f"a run with --root also needs {' and '.join(missing_flags)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        result_df = function(spark, **arguments)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(truncate=_MAX_DISPLAY_CHARS)


if __name__ == "__main__":
    main()
