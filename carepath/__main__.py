"""Run one job from the command line.

    python -m carepath <job> <data_dir> [--out <folder>] [--show N]

``<job>`` is any job of :mod:`carepath.plans.queries`,
:mod:`carepath.plans.reports`, :mod:`carepath.plans.prediction` or
:mod:`carepath.plans.study` (for example ``readmission_rate`` or
``run_study``).  With ``--out`` the result is written as Parquet to a
folder that must not exist yet; otherwise its first rows are shown.
Under ``spark-submit`` the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import sys

from .plans import prediction, queries, reports, study
from .session import build_session


def find_job(name: str):
    for module in (queries, reports, prediction, study):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job '{name}'")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carepath", description="Run one readmission analytics job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(app_name=f"carepath-{args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
