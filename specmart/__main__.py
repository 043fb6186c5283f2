"""Command line: run the daily pipeline on tables or CSV drops, or one report.

    python -m specmart daily --tables /data/tables --root /data/zones [--lake URI]
    python -m specmart daily --csv /data/drops --root /data/zones [--lake URI]
    python -m specmart report top10_avg_battery_by_brand --tables /data/tables --out /data/out

On a cluster, ship the package with ``spark-submit --py-files specmart.zip`` and
set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from specmart.plans import daily, folder, profiles, reports
from specmart.session import build_session
from specmart.settings import DATASET

#: Reports that save one CSV file in the output folder.
SAVED_REPORTS = {
    "top10_longest_range": reports.top10_longest_range,
    "top10_avg_battery_by_brand": reports.top10_avg_battery_by_brand,
    "top10_avg_speed_by_brand": reports.top10_avg_speed_by_brand,
}
#: Reports of any length, written as a folder of CSV parts.
REPORTS = {
    "battery_range_correlation": reports.battery_range_correlation,
    "brand_measure_summary": profiles.brand_measure_summary,
    "snapshot_landing_summary": profiles.snapshot_landing_summary,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="specmart")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily", help="extract, transform-and-validate, model, load, analyse")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of the input Parquet tables")
    source.add_argument("--csv", help="folder of CSV drops; each is checked by itself")
    run.add_argument("--root", required=True, help="folder of the output zones")
    run.add_argument("--lake", default=None, help="lake URI for the load stage")
    run.add_argument("--dataset", default=DATASET)
    rep = sub.add_parser("report", help="compute one report and write it as CSV")
    rep.add_argument("name", choices=sorted({*SAVED_REPORTS, *REPORTS}))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session("specmart")
    if args.command == "daily" and args.csv:
        passed = folder.run_folder(spark, args.csv, daily.RunPaths(args.root, args.lake, args.dataset))
        counts = passed.groupBy("file_name").count().orderBy("file_name").collect()
        for r in counts:
            print(f"{r['file_name']}: {r['count']} rows")
        return 0 if counts else 1
    if args.command == "daily":
        status = daily.run_pipeline(spark, args.tables, daily.RunPaths(args.root, args.lake, args.dataset))
        rows = status.orderBy("stage_no").collect()
        for r in rows:
            print(f"{r['stage_no']} {r['stage']}: {r['status']}")
        return 1 if any(r["status"] == "failed" for r in rows) else 0
    if args.name in SAVED_REPORTS:
        SAVED_REPORTS[args.name](spark, args.tables, args.out)
    else:
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").csv(args.out, header=True, escape='"')
    return 0


if __name__ == "__main__":
    sys.exit(main())
