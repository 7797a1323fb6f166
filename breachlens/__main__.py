"""Command line: run one job over a table folder and show or write its result."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from breachlens import jobs
from breachlens.session import build_session

# Options that choose what a job shows, for those jobs that have a parameter of the same name.
CHOICES = {
    "years": {"type": int, "nargs": "*", "help": "years to select; without any, nothing is selected"},
    "sectors": {"nargs": "*", "help": "sectors to select"},
    "categories": {"nargs": "*", "help": "incident categories to select"},
    "top_n": {"type": int, "help": "how many incident types to trend"},
    "n": {"type": int, "help": "how many incident types to trend"},
    "drill_sector": {"help": "sector of the drill-down"},
    "sector": {"help": "sector of the drill-down"},
    "before": {"help": "folder of the tables' earlier version"},
    "as_of": {"help": "first day of a quarter, such as 2024-01-01"},
    "model": {"help": "folder of a saved classifier"},
}


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def parse(argv: list[str] | None = None) -> tuple[argparse.Namespace, dict]:
    """The arguments, and those that choose what the job shows. A choice that the job doesn't have is an error."""
    parser = argparse.ArgumentParser(prog="breachlens", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(available()), metavar="job")
    parser.add_argument("tables", nargs="?", help="folder of the tables, or of the published CSV files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    for name, how in CHOICES.items():
        parser.add_argument("--" + name.replace("_", "-"), **how)
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in CHOICES if getattr(args, name) is not None}
    if args.job and not args.list:
        takes = inspect.signature(available()[args.job]).parameters
        if args.tables is None:
            parser.error(f"{args.job} needs a folder")
        if unknown := [name for name in given if name not in takes]:
            parser.error(f"{args.job} has no choice of {', '.join(unknown)}")
        if missing := [name for name, p in list(takes.items())[2:] if p.default is p.empty and name not in given]:
            parser.error(f"{args.job} needs --{missing[0]}")
    return args, given


def main(argv: list[str] | None = None) -> None:
    args, given = parse(argv)
    if args.list or not args.job:
        for name, fn in sorted(available().items()):
            choices = [f"--{p.replace('_', '-')}" for p in inspect.signature(fn).parameters if p in CHOICES]
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}", *choices)
        return
    found = available()[args.job](build_session(args.master), args.tables, **given)
    if not isinstance(found, DataFrame):
        print(found)
    elif args.out:
        found.write.parquet(args.out)
    else:
        found.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
