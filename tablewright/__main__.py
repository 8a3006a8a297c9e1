"""Run one job from the command line.

    python -m tablewright JOB DATA_DIR [--out PATH] [--show N]

JOB is a job name such as ``top_scorers``; DATA_DIR holds the input tables as
``<name>.parquet``. With ``--out`` the result is written there as Parquet; otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = [
    "tablewright.plans.subscribers",
    "tablewright.plans.rosters",
    "tablewright.plans.game_logs",
    "tablewright.plans.leaderboards",
    "tablewright.plans.ingest",
    "tablewright.plans.words",
    "tablewright.plans.runs",
    "tablewright.streaming.run_log_audit",
    "tablewright.streaming.attempt_outcomes",
    "tablewright.streaming.game_log_upsert",
]


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablewright", description="Run one tablewright job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablewright {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
