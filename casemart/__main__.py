"""Run one warehouse job from the command line.

    python -m casemart build_warehouse /data/feed --show 25
    spark-submit --py-files casemart.zip casemart/__main__.py top_categories /data/feed --output /out/top

The folder holds the ``incident_reports``, ``report_updates`` and
``category_rules`` Parquet tables. The job's result is shown, written as
Parquet to ``--output`` (a new path), or only counted. A job that runs data
checks prints those that fail, and then ends with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from casemart import jobs
from casemart.operators.checks import note_failures
from casemart.session import get_session


def available_jobs() -> dict:
    """Public job functions of ``casemart.jobs`` by name."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="casemart", description="Run one incident warehouse job.")
    parser.add_argument("job", choices=sorted(catalog), help="job to run")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for written tables")
    parser.add_argument("--root", default=None, help="lasting folder of the warehouse to build or refresh")
    parser.add_argument("--feed-csv", default=None, help="published CSV files to build from")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this new path")
    args = parser.parse_args(argv)

    job = catalog[args.job]
    takes = inspect.signature(job).parameters
    if args.root and "root" not in takes:
        parser.error(f"{args.job} has no lasting folder")
    if bool(args.feed_csv) != ("feed_csv" in takes):
        parser.error(f"{args.job} {'needs' if 'feed_csv' in takes else 'does not take'} --feed-csv")
    shared = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = get_session(app=f"casemart-{args.job}", master=args.master, extra=shared)
    failed: list[str] = []
    given = {"root": args.root, "feed_csv": args.feed_csv}
    result = job(spark, args.folder, **{k: v for k, v in given.items() if v}, **({"failed": failed} if "failed" in takes else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    if "passed" in result.columns:
        note_failures(result, failed)
    for check in failed:
        print(f"failed: {check}")
    return int(bool(failed))


if __name__ == "__main__":
    sys.exit(main())
