"""Run one job and write its result.

    python -m vidpulse features.build_video_features --tables /data/tables --out /data/out/features

The job is named ``<module>.<function>`` inside ``vidpulse.plans``; it is
called with the session and the tables folder, and its DataFrame is written
as Parquet (or shown when no output path is given).
"""

from __future__ import annotations

import argparse
import importlib

from vidpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vidpulse")
    parser.add_argument("job", help="module.function inside vidpulse.plans, e.g. features.build_video_features")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder (Parquet); shows 20 rows when omitted")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    module, _, func = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"vidpulse.plans.{module}"), func)
    spark = build_session(master=args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
