"""Run a named job over a folder of tables and write its result.

    python -m smokesignal JOB TABLE_DIR OUTPUT [--format parquet|csv|json]

``JOB`` is the name of a job function in ``smokesignal.plans`` (for example
``fire_alerts`` or ``avg_temperature_per_second``); ``TABLE_DIR`` holds the
raw tables as ``<name>.parquet``.  The output is overwritten, so a rerun
gives the same files.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from smokesignal.plans import (
    control,
    customers,
    forecast,
    monitoring,
    reports,
    retail,
    rolling,
    sensors,
    states,
    streams,
    words,
)
from smokesignal.plans import jobs as publishing
from smokesignal.session import configure, create_session

MODULES = [
    sensors,
    control,
    retail,
    states,
    words,
    rolling,
    streams,
    reports,
    monitoring,
    customers,
    forecast,
    publishing,
]


def jobs() -> dict[str, object]:
    """Every public job function ``(spark, base_dir, ...) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smokesignal", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("table_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate tables")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.table_dir and args.output):
        parser.error("JOB, TABLE_DIR and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    # spark-submit supplies master and partitions; plain Python runs local[*]
    spark = configure(create_session(checkpoint_dir=args.checkpoint_dir))
    result = registry[args.job](spark, args.table_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
