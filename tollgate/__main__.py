"""Command-line entry point for running the jobs with ``spark-submit``.

Examples::

    spark-submit --py-files tollgate.zip -m tollgate daily /data/wap --date 2026-01-15 --root /data/deploy
    python -m tollgate audit /data/wap --out /data/reports/audit
    python -m tollgate replay /data/wap --out /data/reports/published

``tables`` is the folder holding the input tables as ``<name>.parquet``.
Results are shown, or written as Parquet to ``--out``.  The session's
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tollgate.plans import ingest, models, monitoring, pipeline, publishing, quality, runs
from tollgate.sources.tables import table_path


def _daily(spark, tables, args):
    layout = None
    if args.root:
        seed = args.published_base or [table_path(tables, "published_transactions")]
        layout = pipeline.WapTables.under(spark, args.root, published_base=tuple(seed))
    return runs.daily_wap_run(spark, tables, batch_date=args.date, as_of=args.as_of, tables=layout)


JOBS = {
    "daily": _daily,
    "replay": lambda spark, tables, args: runs.replay_daily_batches(spark, tables),
    "audit": lambda spark, tables, args: quality.audit_batches(spark, tables),
    "publish-metrics": lambda spark, tables, args: publishing.publish_metrics(spark, tables),
    "models": lambda spark, tables, args: models.materialize_models(spark, tables),
    "ingest": lambda spark, tables, args: ingest.ingest_api_pages(spark, tables),
    "freshness": lambda spark, tables, args: monitoring.monitor_freshness_runs(spark, tables),
    "lineage": lambda spark, tables, args: monitoring.record_lineage(spark, tables),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tollgate", description="Run a write-audit-publish job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--date", help="batch date for the daily job (default: the earliest staged batch)")
    parser.add_argument("--as-of", dest="as_of", help="run time for the daily job (default: batch date 01:00)")
    parser.add_argument("--root", help="deployment folder the daily job keeps its tables in, run after run")
    parser.add_argument("--published-base", dest="published_base", action="append",
                        help="read-only files the published table starts from (repeatable; default: the given published_transactions)")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tollgate-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables, args)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
