"""Run one job over a folder of source tables.

usage: python -m orderlake JOB ROOT [--lake PATH] [--out PATH] [--master URL] [--show N]
       python -m orderlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlake.jobs import registry
from orderlake.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = registry()
    parser = argparse.ArgumentParser(prog="orderlake", description="Order-lifecycle analytics on Spark.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet source tables")
    parser.add_argument("--lake", help="folder of the lake that a storing job replaces or extends; by default a new one")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="by default the one that the application was started with")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in jobs.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.root:
        parser.error("ROOT is required")
    if args.lake and "lake_root" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} keeps no lake")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.root, **({"lake_root": args.lake} if args.lake else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
