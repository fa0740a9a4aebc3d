"""Command-line stages for ``spark-submit`` (or ``python -m basketrank``).

    concat YYMM ROOT        gather <ROOT>/Logs/v1/20YY/MM/** into <ROOT>/YYMM.log
    parse  YYMM ROOT        parse and rate <ROOT>/YYMM.log into <ROOT>/YYMMratings
    model  NAME ROOT        fit the four families on <ROOT>/NAME and publish them
    run    YYMM ROOT        all three, resumable, under <ROOT>/runs/YYMM

The session comes from ``spark-submit`` (master, memory, checkpoint folder);
``--format`` picks the document sink (parquet, json or mongodb).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from basketrank.plans.log_jobs import parse_and_rate
from basketrank.plans.model_jobs import build_models
from basketrank.plans.monthly import run_month
from basketrank.sources.logs import compact_month_logs, read_month_log, scan_month_logs
from basketrank.sources.rated_log import read_rated_log


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketrank", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("stage", choices=["concat", "parse", "model", "run"])
    parser.add_argument("name", help="month YYMM, or the rated log name for 'model'")
    parser.add_argument("root", help="root folder holding Logs/v1 and the stage outputs")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "mongodb"])
    parser.add_argument("--single-file", action="store_true",
                        help="write the month log as one file")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"basketrank-{args.stage}").getOrCreate()
    root = args.root.rstrip("/")
    if args.stage == "concat":
        compact_month_logs(scan_month_logs(spark, root, args.name),
                           f"{root}/{args.name}.log", args.single_file)
    elif args.stage == "parse":
        parse_and_rate(read_month_log(spark, f"{root}/{args.name}.log"),
                       f"{root}/{args.name}ratings")
    elif args.stage == "model":
        rated = read_rated_log(spark, f"{root}/{args.name}/ratings")
        build_models(rated, f"{root}/published", format=args.format)
    else:
        run_month(scan_month_logs(spark, root, args.name), f"{root}/runs/{args.name}",
                  args.name, format=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
