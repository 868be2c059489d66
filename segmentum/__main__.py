"""Run one job from the command line.

    python -m segmentum JOB ROOT [--out PATH] [--format parquet|csv]
    python -m segmentum --list
    spark-submit --py-files segmentum.zip segmentum/__main__.py JOB ROOT [--out PATH]

JOB is a job name (for example ``segment_summary`` or ``streaming_rfm_state``),
ROOT the folder holding the retail tables. ``--out`` names a new folder;
without it the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from segmentum.plans import campaigns, jobs, models, tables
from segmentum.streaming import jobs as streams

MODULES = (jobs, models, tables, campaigns, streams)


def available() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (not callable(fn) or name.startswith("_")
                    or getattr(fn, "__module__", "") != module.__name__):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "root"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found.setdefault(name, fn)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="segmentum", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"segmentum {args.job}").getOrCreate()
    result = found[args.job](spark, args.root)
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
