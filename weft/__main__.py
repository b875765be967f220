"""Command line: run one job over a folder of input tables and show or save its result.

    python -m weft list
    python -m weft weather.monthly_report /data/tables
    python -m weft plays.keyword_count /data/tables --rows 50
    python -m weft sensors.sensor_gaps /data/tables --save /out/gaps
    python -m weft text.word_count /data/tables --out /out/word_count
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

FAMILIES = ["weather", "sensors", "plays", "text", "tables"]


def _jobs() -> dict[str, object]:
    found = {}
    for family in FAMILIES:
        module = importlib.import_module(f"weft.jobs.{family}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[f"{family}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m weft", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="family.job, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument("--out", help="folder for the job's own outputs (default: a new folder "
                                      "under spark.checkpoint.dir)")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster is set")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:48s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job from 'list' and a data folder")

    from pyspark.sql import SparkSession

    from weft.session import local_session

    active = SparkSession.getActiveSession()
    spark = active or local_session(cores=args.cores)
    job = jobs[args.job]
    if args.out and "out" in inspect.signature(job).parameters:
        result = job(spark, args.data_dir, out=args.out)
    else:
        result = job(spark, args.data_dir)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
