"""Run one job from the command line.

    python -m fairway plans.golf.player_season_stats /data/golf --show 20
    python -m fairway plans.reports.report_course_difficulty /data/golf --out /data/out/report

The job is named by its module path under ``fairway`` and function name; it is called
with the session and the data folder, and its result is shown or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from fairway.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fairway", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job",
                        help="module.function under fairway, e.g. plans.golf.clean_results")
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None,
                        help="Spark master (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", default=None, help="write the result here as Parquet instead")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.WARNING, format="%(message)s")
    logging.getLogger("fairway").setLevel(logging.INFO)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"fairway.{module_name}"), func_name)
    spark = build_session(master=args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
