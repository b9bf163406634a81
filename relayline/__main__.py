"""Run one job from the command line.

    python -m relayline <module>.<job> <data_dir> [--out FOLDER] [--show N]

For example ``python -m relayline goods.goods_stock_sync /data/tables --out
/data/out/goods``. The job's result is written as Parquet to ``--out`` (by
the executors) or, with ``--show``, its first rows are printed. Use
spark-submit for a cluster; set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("roster", "students", "audit", "goods", "logistics", "feeds")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="relayline", description="Run a relayline job.")
    parser.add_argument("job", help="<module>.<job>, e.g. audit.total_run_counts")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    module_name, _, job_name = args.job.partition(".")
    if module_name not in MODULES or not job_name:
        parser.error(f"job must be <module>.<job> with module one of {', '.join(MODULES)}")
    module = importlib.import_module(f"relayline.jobs.{module_name}")
    job = getattr(module, job_name, None)
    if job is None or not callable(job):
        parser.error(f"no job {job_name!r} in relayline.jobs.{module_name}")

    builder = SparkSession.builder.appName(f"relayline {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
