"""Command line: run one job over a table folder.

    python -m smogline JOB TABLES_DIR [--out PATH] [--format parquet|json]

Without ``--out`` the job's row count and first rows are printed; with it the
result is written to PATH (replacing it).  ``python -m smogline --list``
names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from smogline import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] in (["spark", "tables_dir"], ["spark", "responses_dir"])
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smogline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet, or the response files of a *_from_files job")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing table folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"smogline-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{result.count()} rows")
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
