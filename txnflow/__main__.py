"""Command line: run a scheduled pass, one job, or the landing and silver streams.

    python -m txnflow pass --warehouse /data/wh --as-of 2026-03-31T00:00:00Z [--policy refresh]
    python -m txnflow job build_fraud_metrics --tables /data/tables [--out /data/out/fraud]
    python -m txnflow streams --source /broker/landing --warehouse /data/wh [--every "30 minutes"]
"""

from __future__ import annotations

import argparse

from txnflow import jobs
from txnflow.plans.passes import run_pass
from txnflow.session import build_session
from txnflow.sources.warehouse import Warehouse
from txnflow.streaming import jobs as stream_jobs


def _job(name: str):
    for module in (jobs, stream_jobs):
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txnflow")
    parser.add_argument("--master", default=None, help="Spark master; the environment's when omitted")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("pass", help="one incremental pass from bronze to both gold tables")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--as-of", default=None, help="run time (ISO 8601); now when omitted")
    p.add_argument("--policy", choices=["first_write", "refresh"], default="first_write")

    j = sub.add_parser("job", help="run one job over a folder of stored tables")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out", default=None, help="write the result here as Parquet; print 20 rows when omitted")

    s = sub.add_parser("streams", help="run the landing and silver streams")
    s.add_argument("--source", required=True, help="folder the broker message files arrive in")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--every", default=None, help='processing-time trigger such as "30 minutes"; '
                                                 "process what is there and stop when omitted")

    args = parser.parse_args(argv)
    spark = build_session("txnflow", args.master)
    if args.command == "pass":
        run_pass(spark, Warehouse(spark, args.warehouse), args.as_of, args.policy).show()
    elif args.command == "job":
        df = _job(args.name)(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
    else:
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        queries = stream_jobs.start_streams(spark, args.source, Warehouse(spark, args.warehouse), trigger=trigger)
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
