"""Command line: run a job over a folder of source tables.

    python -m dealerflow list
    python -m dealerflow run popular_models --tables /data/tables --out /data/out/popular --format parquet
    python -m dealerflow refresh --tables /data/tables --out /data/marketplace

``run`` writes the job's result to ``--out`` (which must not exist unless
``--mode overwrite`` is given) or shows it when no output is given; ``refresh`` rebuilds silver and the ten gold tables.
"""

from __future__ import annotations

import argparse
import inspect

from dealerflow import jobs
from dealerflow.session import build_session

_HELPERS = {"read_table", "bronze", "silver", "feed_lines", "api_pages"}


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name not in _HELPERS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dealerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding the source Parquet tables")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists",
                     help="what to do when --out exists (errorifexists, overwrite, append)")
    refresh = sub.add_parser("refresh", help="rebuild silver and all gold tables")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--format", default="json")
    for command in (run, refresh):
        command.add_argument("--shared", help="folder that all machines reach, for intermediate tables "
                                              "(default: the setting spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(conf={"spark.checkpoint.dir": args.shared} if args.shared else None)
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            result.write.mode(args.mode).format(args.format).save(args.out)
        else:
            result.show(50, truncate=False)
    else:
        from dealerflow.plans.refresh import refresh_gold
        refresh_gold(spark, jobs.bronze(spark, args.tables), args.out, args.format).show(truncate=False)


if __name__ == "__main__":
    main()
