"""Run one job from the command line and print or save its result.

    python -m marketbars JOB FOLDER [--param name=value ...] [--output PATH] [--show N]

FOLDER holds the landed tables.  ``--output`` writes the result as Parquet;
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from marketbars.jobs import all_jobs
from marketbars.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="marketbars", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    params = {name: int(value) if value.lstrip("-").isdecimal() else value
              for name, value in (p.split("=", 1) for p in args.param)}
    spark = build_session(f"marketbars-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.folder, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
