"""Run one named result over a folder of tables.

    python -m severitas RESULT TABLES_DIR [--out PATH] [--show N]

RESULT is the name of a plan function, e.g. ``accident_pivot_report`` or
``run_metrics``. With ``--out`` the result is written there as Parquet
(which must not exist yet); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from severitas.plans import (
    duplicates, evaluation, features, ingest, levels, model, pivots, records, study, validation, weather,
)
from severitas.streaming import plans as streaming

PLAN_MODULES = [
    records, weather, duplicates, features, pivots, levels, ingest, evaluation, model, validation, study, streaming,
]


def find_plan(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown result: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="severitas", description=__doc__.splitlines()[0])
    parser.add_argument("result")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    plan = find_plan(args.result)
    spark = (
        SparkSession.builder.appName(f"severitas-{args.result}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = plan(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
