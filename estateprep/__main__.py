"""Command line: run a preparation preset or any job over a data folder.

    python -m estateprep prepare robust   --data DIR --out DIR [--price-strategy S]
    python -m estateprep prepare standard --data DIR --out DIR [--price-strategy S]
    python -m estateprep job NAME --data DIR --out DIR

``prepare`` validates the inputs, writes the ``split=train`` and
``split=test`` CSV folders under ``--out`` and prints the row counts.
``job`` writes the named job's result as Parquet to ``--out``. Spark
settings come from the environment (``spark-submit`` or
``spark-defaults.conf``); on a cluster set ``spark.checkpoint.dir`` to
shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import jobs, market, model_choice, prepare
from .session import build_session


def _jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the job modules that takes a session and a data folder."""
    return {
        name: fn
        for module in (jobs, market, model_choice)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m estateprep", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("prepare", help="run a preparation preset and write its CSV folders")
    p.add_argument("preset", choices=["robust", "standard"])
    p.add_argument("--data", required=True, help="folder holding the listing, store and centroid tables")
    p.add_argument("--out", required=True, help="output folder (replaced)")
    p.add_argument("--price-strategy", default="group_median",
                   choices=["group_median", "global_median", "group_first"])
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name", choices=sorted(_jobs()))
    j.add_argument("--data", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "prepare":
        cleaned = prepare.load_cleaned(spark, args.data)
        run = prepare.prepare_robust if args.preset == "robust" else prepare.prepare_standard
        result = run(cleaned, args.out, args.price_strategy)
        print(json.dumps({"preset": args.preset, "counts": result.counts, "paths": result.paths}))
    else:
        _jobs()[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
        print(json.dumps({"job": args.name, "out": args.out}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
