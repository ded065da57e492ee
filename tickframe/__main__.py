"""Run one job by name: ``python -m tickframe JOB TABLES_DIR [--set NAME=VALUE ...] [--out PATH] [--show N]``.

``--set`` passes a setting that the job takes, such as ``--set root=/tables``
for curate_lasting_tables to keep its tables there from run to run.
Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import json

from tickframe.plans.catalog import JOBS
from tickframe.session import build_session


def setting(text: str) -> tuple[str, object]:
    """``name=value`` with the value as a number or truth value where it reads as one, else as text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main() -> None:
    parser = argparse.ArgumentParser(prog="tickframe", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for every input table")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job; may be repeated")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.tables_dir, **dict(map(setting, args.set)))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
