"""Run one job from the command line.

    python -m geotrends JOB FOLDER [--target PATH] [--out PATH] [--show N]
    python -m geotrends --list
    spark-submit --py-files geotrends.zip geotrends/__main__.py JOB FOLDER --out PATH

``FOLDER`` holds the tables as ``<name>.parquet``. With ``--out`` the result is written
as Parquet to a new folder; otherwise its first rows are shown. Jobs that keep files of
their own, such as streams, keep them in ``--target``; run again with the same target, a
stream continues where it stopped.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from geotrends.plans import archive, lines, networks, regions, statuses
from geotrends.streaming import alert_positions, line_jobs, live_map, status_jobs, trending

MODULES = [statuses, networks, archive, regions, lines, status_jobs, live_map, alert_positions,
           trending, line_jobs]


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, folder)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geotrends", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--target")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    options = {}
    if args.target:
        if "target" not in inspect.signature(jobs[args.job]).parameters:
            parser.error(f"{args.job} keeps no files in a target folder")
        options["target"] = args.target
    spark = (SparkSession.builder.appName(f"geotrends-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = jobs[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
