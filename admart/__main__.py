"""Command line: run the daily pipeline, or any single job, on Spark.

    python -m admart run --advertisers a.csv --campaigns c.csv --performance p.csv \\
        --root /lake --at "2025-01-16 06:00:00" --as-of 2025-01-15
    python -m admart job campaign_performance_summary --tables /data/landed --show 20

``run`` lands the three CSV feeds, cleans them to silver, reloads the
warehouse copies, builds gold and runs the declared data tests; it exits
with status 1 when a stage fails or any data test fails. ``job`` runs one
named job over a folder of landed tables and prints or saves its rows; jobs
that depend on a date take it as a parameter, as in ``--set as_of=2025-03-31``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from admart.session import build_session


def _jobs() -> dict:
    from admart.plans import (features, gold, history, incremental, medallion, monitoring, past_states, quality, refresh, reports,
                              silver, upkeep)
    found = {}
    for module in (silver, gold, quality, reports, history, incremental, medallion, past_states, features, refresh,
                   monitoring, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "sf_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def job_parameters(job, settings: list[str]) -> dict:
    """NAME=VALUE settings as arguments of a job; values take the type of the parameter's default."""
    known = {name: p.default for name, p in list(inspect.signature(job).parameters.items())[2:]}
    given = dict(setting.partition("=")[::2] for setting in settings)
    unknown = sorted(set(given) - set(known))
    if unknown:
        raise ValueError(f"{job.__name__} has no parameter {', '.join(unknown)}; it takes {', '.join(known) or 'none'}")
    return {name: int(value) if isinstance(known[name], int) else value for name, value in given.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="admart")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run the daily pipeline on three CSV feeds")
    for feed in ("advertisers", "campaigns", "performance"):
        run.add_argument(f"--{feed}", required=True)
    run.add_argument("--root", required=True, help="lake and warehouse folder")
    run.add_argument("--at", required=True, help="run time, UTC")
    run.add_argument("--as-of", required=True, help="business date")
    job = sub.add_parser("job", help="run one job over a folder of landed tables")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--tables", required=True)
    job.add_argument("--show", type=int, default=20)
    job.add_argument("--output", help="write the rows as Parquet here instead of printing them")
    job.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    if args.command == "job":
        try:
            parameters = job_parameters(_jobs()[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(level=logging.WARNING, format="%(message)s")
    logging.getLogger("admart").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "run":
        from admart.operators.landing import read_raw_csv
        from admart.plans.medallion import run_pipeline
        feeds = {f: read_raw_csv(spark, getattr(args, f), f) for f in ("advertisers", "campaigns", "performance")}
        try:
            result = run_pipeline(spark, args.root, feeds, args.at, args.as_of)
        except Exception as exc:
            print(f"pipeline stopped: {exc}", file=sys.stderr)
            return 1
        result.suite.show(200, truncate=False)
        print(f"stage seconds: {result.seconds}")
        return 1 if result.tests_failed else 0
    df = _jobs()[args.name](spark, args.tables, **parameters)
    if args.name == "quality_suite":
        df = df.persist()
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return int(args.name == "quality_suite" and not df.filter("status = 'fail'").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
