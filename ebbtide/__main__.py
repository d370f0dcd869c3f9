"""Run one job from the command line.

    python -m ebbtide <job> <data_dir> [--out PATH] [--show N]

``<job>`` is any job function of ``ebbtide.plans`` (for example
``weekly_scoring_job`` or ``merge_customer_batch``); ``<data_dir>`` is the
folder holding the input Parquet tables. With ``--out`` the result is written
there as Parquet, otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

from ebbtide import plans


def find_job(name: str):
    """The job function of that name in ``ebbtide.plans``, or None."""
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"ebbtide.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m ebbtide", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        print(f"no job named {args.job}", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ebbtide-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
