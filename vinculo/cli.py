"""Command-line interface to list, describe and run jobs, run the workflow, and locate outputs."""

from __future__ import annotations

import argparse
import difflib
import inspect
import json
import logging
from collections.abc import Sequence

from vinculo.jobs.catalog import JOBS, MODULES, discover_jobs
from vinculo.operators.columns import MissingColumnsError
from vinculo.runtime.session import get_session
from vinculo.sources.outputs import Output


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
    elif args.command == "describe":
        _print_job_help(args.job)
    elif args.command == "versions":
        output = Output(get_session(), args.output)
        print(*(output.stale_paths() if args.stale else output.live_paths()), sep="\n")
    else:
        _run(parser, args)


def _run(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    defaults = _get_option_defaults(args.job)
    if unknown_options := dict(args.option).keys() - defaults:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    options = {
        name: _parse_option_value(text, defaults[name]) for name, text in args.option
    }
    accepts_out_dir = "out_dir" in defaults
    if accepts_out_dir:
        options.setdefault("out_dir", args.out_dir)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vinculo").setLevel(logging.INFO)
    spark = get_session(args.master)
    try:
        result_df = JOBS[args.job](spark, args.data_dir, **options)
    except (FileNotFoundError, MissingColumnsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.out_dir and not accepts_out_dir:
        result_df = Output(spark, f"{args.out_dir}/{args.job}").write(result_df).read()
    result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    common_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as encoding=latin-1",
    )

    parser = argparse.ArgumentParser(prog="vinculo", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser("describe", help="explain one job").add_argument(
        "job", type=_job_name
    )

    versions_parser = subparsers.add_parser(
        "versions", help="name the folders that make up an output"
    )
    versions_parser.add_argument(
        "output", help="folder of one output, such as OUT_DIR/release"
    )
    versions_parser.add_argument(
        "--stale", action="store_true", help="name the superseded ones instead"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", type=_job_name)
    run_parser.add_argument("data_dir", help="folder of input tables")
    run_parser.add_argument(
        "out_dir", nargs="?", help="folder for outputs; without it, nothing is kept"
    )

    workflow_parser = subparsers.add_parser(
        "workflow", parents=[common_parser], help="run or resume everything"
    )
    workflow_parser.add_argument("data_dir", help="folder of input tables")
    workflow_parser.add_argument("out_dir", help="folder for outputs")
    workflow_parser.set_defaults(job="run_workflow")
    return parser


def _job_name(name: str) -> str:
    if name not in JOBS:
        suggestion = (
            " or ".join(difflib.get_close_matches(name, JOBS)) or "the list command"
        )
        raise argparse.ArgumentTypeError(f"there is no job {name}; try {suggestion}")
    return name


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _get_option_defaults(job: str) -> dict[str, object]:
    parameters = inspect.signature(JOBS[job]).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _parse_option_value(text: str, default: object) -> object:
    """Parse a comma-separated list if the default is a tuple, else a number, boolean or string."""
    if isinstance(default, tuple):
        return text.split(",")
    try:
        return text if isinstance(default, str) else json.loads(text.lower())
    except json.JSONDecodeError:
        return text


def _print_job_help(job: str) -> None:
    print(inspect.getdoc(JOBS[job]))
    for name, default in _get_option_defaults(job).items():
        if name != "out_dir":
            print(f"  --option {name}=...  (default: {default})")


def _list_jobs() -> None:
    for module in MODULES:
        print(module.__name__)
        for name, job in discover_jobs(module).items():
            print(f"  {name:32}{job.__doc__.splitlines()[0]}")
