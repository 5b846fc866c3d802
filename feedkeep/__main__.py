"""Command line: run a job over the landing tables, or load a feed.

    python -m feedkeep job orders_daily_revenue /data/landing --out /data/reports/daily
    python -m feedkeep ingest orders s3a://b/raw/orders/ s3a://b/processed/orders s3a://b/rejected/orders

Under ``spark-submit`` the submitted master is kept; otherwise the job runs
on ``local[*]`` (or ``--master``).
"""

from __future__ import annotations

import argparse
import inspect
import json
import os

from feedkeep import jobs
from feedkeep.plans.ingest import ingest
from feedkeep.session import build_session
from feedkeep.spec import SPECS


def _job_names():
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="feedkeep", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("job", help="run a job over the landing tables")
    run.add_argument("name", choices=_job_names())
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20)
    load = sub.add_parser("ingest", help="load a feed's CSV files into its table")
    load.add_argument("dataset", choices=sorted(SPECS))
    load.add_argument("source")
    load.add_argument("target")
    load.add_argument("rejected")
    load.add_argument("--mode", choices=["merge", "append", "overwrite"])
    load.add_argument("--columns", choices=["drop", "evolve", "fail"], default="drop")
    load.add_argument("--batch-id")
    args = parser.parse_args(argv)

    submitted = "SPARK_SUBMIT_OPTS" in os.environ or os.environ.get("PYSPARK_SUBMIT_ARGS")
    spark = build_session(None if submitted and not args.master else (args.master or "local[*]"))
    if args.command == "job":
        df = getattr(jobs, args.name)(spark, args.tables_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        report = ingest(spark, SPECS[args.dataset], args.source, args.target, args.rejected,
                        mode=args.mode, columns=args.columns, batch_id=args.batch_id)
        print(json.dumps({k: v for k, v in vars(report).items() if k != "write"}))


if __name__ == "__main__":
    main()
