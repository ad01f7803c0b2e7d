"""Run one job from the command line.

    spark-submit --py-files dockwise.zip -m dockwise top_stations /data/bikeshare
    python -m dockwise station_activity /data/bikeshare --output /data/out/activity

Without ``--output`` the first rows are printed; with it the whole result is
written as Parquet to a new folder (an existing one is never replaced).
"""

from __future__ import annotations

import argparse
import inspect

from dockwise.plans import jobs
from dockwise.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dockwise", description="Run a bike-share job over a folder of raw tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding journey_raw.parquet, station_raw.parquet, ...")
    parser.add_argument("--output", help="write the result to this new folder as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    spark = build_session(f"dockwise-{args.job}")
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
