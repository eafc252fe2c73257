"""Command line for spark-submit.

    spark-submit --py-files feedstar.zip -m feedstar daily-run \\
        --landing s3a://bucket/landing --store s3a://bucket/lake --run-ts "2025-01-29 06:00:00"
    spark-submit ... -m feedstar job top_movies_per_day --raw s3a://bucket/raw --out s3a://bucket/out/top

``daily-run`` loads the landing folder into the raw store (``{store}/raw``),
builds the models incrementally in ``{store}/models`` and writes the check
report; the warehouse persists between runs. ``job`` runs one named job over
a folder of raw tables and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import os
from datetime import datetime, timezone

from feedstar.plans import build, ingest
from feedstar.session import build_session
from feedstar.sources import landing

JOB_MODULES = ["staging", "analytics", "audit", "landing", "streams"]


def find_job(name: str):
    """The job function called ``name`` in ``feedstar.jobs``."""
    for mod in JOB_MODULES:
        module = importlib.import_module(f"feedstar.jobs.{mod}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedstar", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-run", help="load landed files, build the models, run the checks")
    daily.add_argument("--landing", required=True, help="landing folder (bucket root)")
    daily.add_argument("--store", required=True, help="folder holding the raw tables and models")
    daily.add_argument("--base", default=None, help="optional folder of earlier raw tables (Parquet)")
    daily.add_argument("--run-ts", default=None, help="load time of this run in UTC (default: now)")
    daily.add_argument("--from-day", default=None, help="read only landing folders of this day (yyyyMMdd) or later")
    daily.add_argument("--fail-on-checks", action="store_true", help="exit with status 1 when a check fails")
    job = sub.add_parser("job", help="run one named job over a folder of raw tables")
    job.add_argument("name")
    job.add_argument("--raw", required=True, help="folder of raw tables as Parquet")
    job.add_argument("--out", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily-run":
        run_ts = args.run_ts or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        store = ingest.RawStore(args.store, base=args.base)
        wh = build.Warehouse(os.path.join(args.store, "models"))
        report = ingest.daily_run(spark, landing.list_folder(spark, args.landing, args.from_day), store, wh, run_ts)
        report.show(30, truncate=False)
        if args.fail_on_checks and report.where("not passed").count():
            raise SystemExit(1)
    else:
        find_job(args.name)(spark, args.raw).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
