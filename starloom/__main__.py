"""Command line: ``python -m starloom <job> <folder> [--rows N] [--out PATH]``.

Runs one job of :mod:`starloom.jobs` over a folder of store tables, using
the session configured by ``spark-submit`` or the environment, and either
shows the first rows or writes the whole result as parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starloom import jobs


def available_jobs() -> list[str]:
    """Names of the jobs that can be run from the command line."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m starloom", description=__doc__)
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding music_* and goods_* parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--out", help="write the whole result here as parquet instead of showing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
