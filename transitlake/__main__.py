"""Command line: run one job over a folder of raw tables.

    python -m transitlake list
    python -m transitlake run daily_line_kpi /data/raw --show 20
    python -m transitlake run hourly_station_demand /data/raw --out /data/gold/demand
    python -m transitlake lake /data/bronze /data/silver /data/gold /data/raw --night 2026-04-12

``lake`` takes new Bronze files into the lake in the given folders; with
``--night`` it stops, with status 1, if a source landed nothing on that date.
Jobs that land or publish data write under ``spark.checkpoint.dir``; set it
to a shared folder when running on a cluster.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from transitlake.plans.lake import LakeFolders, MissingSources, update_lake
from transitlake.registry import JOBS
from transitlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="transitlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet raw tables")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--out", default=None, help="write the result as Parquet here")
    update = sub.add_parser("lake", help="take new Bronze files into a lake")
    for folder in ("bronze", "silver", "gold"):
        update.add_argument(folder, help=f"{folder.capitalize()} folder of the lake")
    update.add_argument("tables_dir", help="folder with the fleet, stop, timetable and holiday tables")
    update.add_argument("--night", type=date.fromisoformat, default=None,
                        help="date on which every source must have landed files")
    update.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    if args.command == "lake":
        folders = LakeFolders(args.bronze, args.silver, args.gold)
        try:
            taken = update_lake(spark, args.tables_dir, folders, night=args.night)
        except MissingSources as stopped:
            sys.exit(str(stopped))
        print(*(f"{source}: {files} new files" for source, files in taken.items()), sep="\n")
        return
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{result.count()} rows")


if __name__ == "__main__":
    main()
