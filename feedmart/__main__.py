"""Run one feedmart job: ``python -m feedmart JOB FOLDER [--out PATH] [--show N]``.

FOLDER holds the input tables as ``<name>.parquet``.  With ``--out`` the
result is written there as Parquet (replacing it); otherwise the first
``--show`` rows are printed.  Under ``spark-submit`` the session comes from
the submitting configuration; ``spark.checkpoint.dir`` must name a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from feedmart.jobs import JOBS
from feedmart.session import builder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedmart", description="Run one feedmart job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = builder(f"feedmart-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
