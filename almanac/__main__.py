"""Run one job from the command line.

    python -m almanac JOB TABLES_DIR [--show N] [--output PATH] [--master URL]

``--output`` writes the result as Parquet (the folder must not exist);
otherwise the first ``--show`` rows are printed. ``python -m almanac --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from almanac.jobs import JOBS
from almanac.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="almanac", description="Run an almanac job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding {table}.parquet datasets")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master URL, for example local[8]")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    spark = build_session(app_name=f"almanac-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
