"""Run one report or job from the command line.

    python -m slotyard missing_slots /data/stations --show 20
    spark-submit --py-files slotyard.zip slotyard/__main__.py convert_job \
        /data/stations --output /warehouse/converted

    python -m slotyard metrics_job /data/stations --warehouse /warehouse --batch-id 2030031209
    python -m slotyard missing_slots /data/stations --start "2030-03-12 09:00" --end "2030-03-12 10:00"

``--warehouse``, ``--database`` and ``--target`` say where a job keeps its tables; without them it
writes to a new folder. With ``--output`` the result is written there as Parquet (the folder must not
exist yet); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from slotyard import entrypoints
from slotyard.session import build_session


def available() -> dict:
    """Every ``(spark, data_dir)`` function of ``slotyard.entrypoints``."""
    return {name: fn for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
            if fn.__module__ == entrypoints.__name__ and not name.startswith("_")}


# Options that are passed on to the reports and jobs that take them.
OPTIONS = {
    "start": "first moment of the slot calendar, UTC",
    "end": "end of the slot calendar, UTC",
    "warehouse": "folder of the warehouse tables to append to",
    "database": "catalog database of the tables to append to, instead of a folder",
    "batch_id": "id of this run; tables that hold it already get nothing",
    "target": "folder of the dataset to bring up to date",
}


def main(argv: list[str] | None = None) -> None:
    jobs = available()
    parser = argparse.ArgumentParser(prog="slotyard", description=__doc__.splitlines()[0],
                                     epilog="names: " + ", ".join(sorted(jobs)))
    parser.add_argument("name", choices=sorted(jobs), metavar="name",
                        help="report or job to run (listed below)")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    for option, meaning in OPTIONS.items():
        parser.add_argument(f"--{option.replace('_', '-')}", help=meaning)
    args = parser.parse_args(argv)
    chosen = {option: getattr(args, option) for option in OPTIONS if getattr(args, option) is not None}
    unknown = chosen.keys() - inspect.signature(jobs[args.name]).parameters.keys()
    if unknown:
        parser.error(f"{args.name} does not take --{min(unknown).replace('_', '-')}")
    spark = build_session(app_name=f"slotyard-{args.name}")
    result = jobs[args.name](spark, args.data_dir, **chosen)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
