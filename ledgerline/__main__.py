"""Run one job from the command line and store its result as Parquet.

    python -m ledgerline plans.warehouse.daily_order_warehouse_job /data/shop /out/app_gmv
    python -m ledgerline streaming.orders.live_order_analytics_job /data/shop /out/categories

The job is named by its module below ``ledgerline`` and its function; it is
called with the session and the data folder, and its result is written to
the output folder (replacing it).  ``--master`` sets the Spark master for a
local run; on a cluster, pass this file to ``spark-submit`` with the package
zipped in ``--py-files`` and the cluster's settings, including
``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

import argparse
import importlib

from ledgerline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function below ledgerline, e.g. plans.orders.category_sales_job")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name or not func_name.endswith("_job"):
        parser.error("job must be module.function with a name ending in _job")
    job = getattr(importlib.import_module(f"ledgerline.{module_name}"), func_name)
    spark = build_session(args.master) if args.master else build_session()
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
