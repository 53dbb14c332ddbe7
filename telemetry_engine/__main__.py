"""Run one job from the command line.

    python -m telemetry_engine JOB ROOT [--context KEY=VALUE ...] [--end TIME]
                               [--target PATH] [--output PATH] [--show N]

ROOT is the folder holding the tables as ``<table>.parquet``.  ``--context``
(once for each key) and ``--end`` choose the tenant and the end time of a
per-minute job, ``--target`` the table that a migration writes to; a job that
doesn't take a given option refuses it.  With ``--output`` the result is
written there as Parquet; otherwise the first ``--show`` rows are printed.
``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from telemetry_engine.jobs import Job, all_jobs


def _context_entry(text: str) -> tuple[str, str]:
    key, sign, value = text.partition("=")
    if not key or not sign:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _job_options(parser: argparse.ArgumentParser, job: Job, args: argparse.Namespace) -> dict[str, object]:
    """The given options as arguments of the job, which must take them and get all it needs."""
    given = {"context": dict(args.context) if args.context else None, "end": args.end, "target": args.target}
    given = {name: value for name, value in given.items() if value is not None}
    params = inspect.signature(job).parameters
    for name in given:
        if name not in params:
            parser.error(f"{args.job} takes no --{name}")
    for name, param in list(params.items())[2:]:
        if param.default is param.empty and name not in given:
            parser.error(f"{args.job} needs --{name}")
    return given


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="python -m telemetry_engine", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--context", action="append", type=_context_entry, metavar="KEY=VALUE")
    parser.add_argument("--end", type=dt.datetime.fromisoformat, metavar="TIME")
    parser.add_argument("--target", metavar="PATH")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.root:
        parser.error("ROOT is required")
    options = _job_options(parser, jobs[args.job], args)
    spark = SparkSession.builder.appName(f"telemetry-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
