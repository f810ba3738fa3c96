"""Run one job from the command line.

    python -m cardsight <job> <base_dir> [--master local[8]] [--store <folder>] [--show 20]

<job> is a job function of cardsight.plans or cardsight.streaming.jobs, e.g.
batch_transaction_features, training_report or stream_transaction_features;
<base_dir> holds the raw tables as <name>.parquet. Tables are written under the
store folder (default: a folder in spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ["cardsight.plans.feature_jobs", "cardsight.plans.quality_jobs", "cardsight.plans.raw_jobs",
               "cardsight.plans.pattern_jobs", "cardsight.plans.store_jobs", "cardsight.plans.training_jobs",
               "cardsight.plans.udf_jobs",
               "cardsight.plans.end_to_end", "cardsight.streaming.jobs"]


def find_job(name: str):
    for m in JOB_MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    ap = argparse.ArgumentParser(prog="cardsight", description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("base_dir")
    ap.add_argument("--master", default=None)
    ap.add_argument("--store", default=None, help="feature store root (cardsight.store.root)")
    ap.add_argument("--show", type=int, default=20)
    args = ap.parse_args()
    from pyspark.sql import SparkSession
    from cardsight.session import JOB_CONF, STORE_ROOT_CONF
    builder = SparkSession.builder.appName(f"cardsight-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in {**JOB_CONF, "spark.ui.enabled": "false"}.items():
        builder = builder.config(k, v)
    if args.store:
        builder = builder.config(STORE_ROOT_CONF, args.store)
    spark = builder.getOrCreate()
    out = find_job(args.job)(spark, args.base_dir)
    out.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
