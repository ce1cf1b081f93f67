"""Command-line entry: ``python -m recurra <job> --tables DIR --out DIR [options]``.

Jobs:
  rfm          RFM table as CSV (``--as-of``)
  clusters     clustering job: clustered table, long features, profile (``--as-of``, ``--k``)
  features     churn feature table as Parquet (``--as-of``, ``--n``)
  churn        early-warning job: tune, save, score (``--as-of``, ``--n``, ``--a``)
  validate     usage quality: clean table, quarantine and reasons (``--as-of``)
  ingest       typed workbook tables from workbook rows (``--tables`` holds workbook_rows)
"""

from __future__ import annotations

import argparse
import json

from recurra.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recurra", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["rfm", "clusters", "features", "churn", "validate",
                                        "ingest"])
    parser.add_argument("--tables", required=True, help="folder of Parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--as-of", default="2025-01-01")
    parser.add_argument("--n", type=int, default=4, help="months of history per account")
    parser.add_argument("--a", type=int, default=None, help="feature cap (default n)")
    parser.add_argument("--k", type=int, default=None, help="clusters (default: suggested)")
    parser.add_argument("--hire-ratio", action="store_true",
                        help="add hire-ratio lags to the feature table")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session("recurra-" + args.job, master=args.master)
    if args.job == "rfm":
        from recurra.plans.segmentation import run_rfm_report
        result = {"path": run_rfm_report(spark, args.tables, args.out, args.as_of)}
    elif args.job == "clusters":
        from recurra.plans.clusters import run_cluster_report
        result = run_cluster_report(spark, args.tables, args.out, args.as_of, args.k)
    elif args.job == "features":
        from recurra.plans.usage_jobs import run_churn_features
        result = {"path": run_churn_features(spark, args.tables, args.out, args.as_of, args.n,
                                             args.hire_ratio)}
    elif args.job == "churn":
        from recurra.plans.early_warning import run_churn_warning
        run = run_churn_warning(spark, args.tables, args.out, args.as_of, args.n, args.a)
        result = {"best_model": run["best_model"], "folder": run["base"],
                  "ranking": [(r["rank"], r["model"]) for r in run["leaderboard"]]}
    elif args.job == "validate":
        from recurra.plans.usage_jobs import run_usage_validation
        result = run_usage_validation(spark, args.tables, args.out, args.as_of)
    else:
        from recurra.sources.tables import read_workbook_rows
        from recurra.sources.workbook import run_ingest
        result = run_ingest(spark, read_workbook_rows(spark, args.tables), args.out)
    print(json.dumps(result, default=str, indent=2))
    spark.stop()


if __name__ == "__main__":
    main()
