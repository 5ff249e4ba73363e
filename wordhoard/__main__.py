"""Run one job from the command line and write its result as Parquet.

    python -m wordhoard list
    python -m wordhoard build_inverted_index /data/tables /data/out/index
    python -m wordhoard index_text_folder /data/texts /data/out/report --into /data/engine
    python -m wordhoard search_store_given_query /data/engine /data/out/docs --query "play soccer"

The session is whatever ``spark-submit`` (or the default builder) provides; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from wordhoard.plans import bloom, corpus, dictionary, discovery, search, tags

MODULES = (corpus, search, dictionary, discovery, bloom, tags)


def jobs() -> dict:
    """Every public ``job(spark, folder)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wordhoard", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--query", action="append", help="a query for search_store_given_query; may be repeated")
    parser.add_argument("--into", help="new folder for the store and text export of index_text_folder")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error(f"unknown job {args.job!r} or missing folders; try 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wordhoard-{args.job}").getOrCreate()
    given = {"queries": tuple(args.query)} if args.query else {}
    if args.into:
        given["into"] = args.into
    available[args.job](spark, args.tables, **given).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
