"""Command-line runner: ``python -m encore JOB --data-dir DIR [--out PATH]``.

Runs one job over the tables in DIR. With ``--out`` the result is written as Parquet
(an existing output is refused, never replaced); split jobs write one table per
side under ``OUT/train`` and ``OUT/validation``; clean_listens writes ``OUT/clean`` and
``OUT/quarantine`` and reports rows per outcome. Row counts of the inputs read and of every
written table are printed, so each preparation step reports its before and after.
Without ``--out`` the first rows are shown. Streaming jobs go on from ``--resume-dir``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from encore.plans.catalog_of_jobs import JOBS, SPLIT_OUTPUTS
from encore.sources import read_listens, table_path, write_table
from encore.session import checkpoint


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--out")
    parser.add_argument("--resume-dir", help="for streaming jobs: the folder in which an earlier run stopped, or a new one")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    report = {"job": args.job,
              "listens_rows": read_listens(spark, table_path(args.data_dir, "listens")).count()}
    if args.resume_dir and not args.job.startswith("stream_"):
        parser.error("--resume-dir is for streaming jobs")
    result = JOBS[args.job](spark, args.data_dir, *([args.resume_dir] if args.resume_dir else []))
    if not args.out:
        result.show(args.show, truncate=False)
    else:
        mode = "errorifexists"
        flag = SPLIT_OUTPUTS.get(args.job)
        if args.job == "clean_listens":
            from encore.plans.profile import write_clean_listens
            counts = write_clean_listens(spark, table_path(args.data_dir, "listens"),
                                         f"{args.out.rstrip('/')}/clean",
                                         f"{args.out.rstrip('/')}/quarantine", mode)
            report["rows_per_outcome"] = {r["outcome"]: r["n_rows"] for r in counts.collect()}
        elif flag:
            labelled = checkpoint(result)
            for side, keep in (("train", True), ("validation", False)):
                path = f"{args.out.rstrip('/')}/{side}"
                write_table(labelled.where(F.col(flag) == keep).drop(flag), path, mode)
                report[f"{side}_rows"] = spark.read.parquet(path).count()
        else:
            write_table(result, args.out, mode)
            report["output_rows"] = spark.read.parquet(args.out).count()
    print(json.dumps(report))


if __name__ == "__main__":
    main()
