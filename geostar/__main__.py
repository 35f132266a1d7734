"""Command line: ``python -m geostar JOB DATA_DIR [--out PATH] [--show N]``.

Runs one job from :mod:`geostar.jobs` on the tables in DATA_DIR.  With
``--out`` the result is written as Parquet; otherwise ``--show`` rows are
printed.  Intermediate tables go to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

import geostar.jobs as J


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(J, inspect.isfunction)
        if f.__module__ == J.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    parser = argparse.ArgumentParser(prog="python -m geostar", description="Run one geostar job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"geostar-{args.job}").getOrCreate()
    df = getattr(J, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
