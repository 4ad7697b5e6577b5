"""Run one job from the command line.

    python -m paylens JOB DATA_DIR [--output PATH] [--rows N] [--explain] [--master URL]

JOB is the name of a job function in paylens.plans (for example batch_etl,
customer_summary or stream_valid_events); DATA_DIR holds the source tables.
The result is shown (N rows, untruncated), or replaces the Parquet dataset at
PATH; --explain prints its physical plan instead. Use --list to see the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["cleaning", "reporting", "joining", "layout", "storage", "jobs", "messages", "streams", "audits",
                "history", "loading", "recovery", "customers", "sharing"]


def _jobs() -> dict:
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"paylens.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="replace this Parquet dataset with the result")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when there is no --output")
    parser.add_argument("--master", default=None, help="Spark master, when not launched by spark-submit")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            summary = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {summary[0] if summary else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")

    from paylens.session import build_session
    from paylens.sources.files import write_parquet

    spark = build_session(args.master)  # None keeps the master given by spark-submit
    result = jobs[args.job](spark, args.data_dir)
    if args.explain:
        result.explain(mode="formatted")
    elif args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
