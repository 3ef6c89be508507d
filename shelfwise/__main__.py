"""Run one job from the command line.

    python -m shelfwise <job> <folder> [--show N] [--out PATH] [--master URL]

``job`` is a function name in ``shelfwise.jobs`` (for example
``division_totals`` or ``end_to_end_refresh``); ``folder`` holds the feeds as
``<feed>.parquet``.  Without ``--out`` the first rows are shown; with it the
result is written as Parquet.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description="Run a shelfwise job over a folder of feeds.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from --list and a folder")
    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
