"""Command line: run one job over a table folder and write its result.

    python -m carespan JOB --tables DIR --out DIR [--master local[8]]
        [--cohort FILE] [--start DAY] [--end DAY] [--as-of DAY]

Flat results are written as Parquet, replacing the previous run; slot
availability is partitioned by slot date; document jobs write one JSON object
per line.  ``--cohort`` names a Parquet file or folder with a ``patientId``
column.  ``python -m carespan --list`` prints the job names with the options
that each takes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from carespan import jobs, record_jobs
from carespan.session import build_session
from carespan.sources.sinks import write_documents, write_partitioned, write_rows

PARTITIONED = {"slot_availability": ("slotDate",)}
DOCUMENTS = {"social_history_export", "patient_documents", "encounter_documents", "patient_charts"}
OPTIONS = ("cohort", "start", "end", "as_of")


def find_jobs() -> dict[str, Callable]:
    """Every job by name."""
    return {name: fn for module in (jobs, record_jobs) for name, fn in inspect.getmembers(module, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == module.__name__}


def job_options(job: Callable) -> list[str]:
    return [o for o in OPTIONS if o in inspect.signature(job).parameters]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carespan", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--cohort", help="Parquet table with the patientId of the wanted patients")
    for day, text in (("--start", "first day of the range"), ("--end", "last day of the range"),
                      ("--as-of", "day for which ages and active policies are told")):
        parser.add_argument(day, type=dt.date.fromisoformat, metavar="YYYY-MM-DD", help=text)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = find_jobs()
    if args.list or not args.job:
        for name in sorted(found):
            print(" ".join([name, *("--" + o.replace("_", "-") for o in job_options(found[name]))]))
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job}")
    if not (args.tables and args.out):
        parser.error("--tables and --out are required")
    options = {o: getattr(args, o) for o in OPTIONS if getattr(args, o) is not None}
    foreign = sorted(set(options) - set(job_options(found[args.job])))
    if foreign:
        parser.error(f"{args.job} does not take {', '.join(foreign)}")
    spark = build_session(f"carespan-{args.job}", args.master)
    if "cohort" in options:
        options["cohort"] = spark.read.parquet(options["cohort"])
    result = found[args.job](spark, args.tables, **options)
    if args.job in PARTITIONED:
        write_partitioned(result, args.out, *PARTITIONED[args.job])
    elif args.job in DOCUMENTS:
        write_documents(result, args.out)
    else:
        write_rows(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
