"""Run one job from the command line and write its result.

    python -m gridlake list
    python -m gridlake run fact_grid_metrics /data/landed /data/gold/fact_grid_metrics
    python -m gridlake run kpi_avg_power /data/landed --show

The session comes from ``spark-submit`` or the environment; jobs that write
tables of their own use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gridlake.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding the landed tables")
    run.add_argument("out", nargs="?", help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists", help="what to do if the output is there already")
    run.add_argument("--show", action="store_true", help="print the first rows instead of writing")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return

    spark = SparkSession.builder.appName(f"gridlake-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.root)
    if args.show or not args.out:
        df.show(20, truncate=False)
    else:
        df.write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
