"""Run one job from the command line.

    spark-submit --py-files vigil.zip vigil/__main__.py JOB DATA_DIR [--output PATH]

JOB is a job name from ``vigil.plans`` without the ``_job`` suffix, for
example ``refresh_summaries`` or ``ingest_message_stream``. The result is
written as Parquet to the new folder ``--output`` when given, otherwise its first rows are
printed.
"""

from __future__ import annotations

import argparse
import importlib

from vigil.session import build_session

PLAN_MODULES = ("summaries", "ingest", "scoring", "store", "analytics", "texts", "live", "corpus", "upkeep")


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"vigil.plans.{module_name}")
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vigil", description="Run one moderation job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(f"vigil-{args.job}")
    result = job(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
