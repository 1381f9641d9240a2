"""Run one job from the command line.

    python -m fxmart fx.fct_usd_avg /data/landed --show 20
    python -m fxmart indicators.indicator_yearly_load /data/landed --warehouse macro

The job is named ``<module>.<function>`` of ``fxmart.plans`` and is called
with ``(spark, source_dir)``; the session comes from ``spark-submit`` or the
local defaults.  Jobs that write need ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from fxmart.plans.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fxmart", description="Run one fxmart job.")
    parser.add_argument("job", help="<module>.<function> in fxmart.plans, e.g. fx.fx_monthly_load")
    parser.add_argument("source_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--warehouse", help="name of the warehouse to load into; created if the catalog has none of that name")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"fxmart.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"fxmart {args.job}").getOrCreate()
    options = {"warehouse": Warehouse(spark, name=args.warehouse)} if args.warehouse else {}
    result = job(spark, args.source_dir, **options)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
