"""Run one job from the command line: ``python -m tickertone JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from tickertone import jobs
from tickertone.session import build_session

# Maps job parameter annotations to argparse options. Model settings can only be passed from Python.
OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def build_parser(catalogue: ModuleType = jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``catalogue``, deriving options from its signature."""
    parser = argparse.ArgumentParser(
        prog=catalogue.__package__, description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in catalogue.__all__:
        job = getattr(catalogue, name)
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save-to", help="a new folder for the result; else a few rows are shown"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option_kwargs = OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
        if option_kwargs and parameter.default is parameter.empty:
            parser.add_argument(name, **option_kwargs)
        elif option_kwargs:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )


def main(argv: Sequence[str] | None = None, catalogue: ModuleType = jobs) -> None:
    """Run the job selected on the command line, then save or show its result."""
    args = vars(build_parser(catalogue).parse_args(argv))
    job = getattr(catalogue, args.pop("job"))
    save_to = args.pop("save_to")
    result = job(build_session(), **args)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
