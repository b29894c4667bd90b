"""Command-line entry for the favourite report job.

    python -m favorank INPUT [INPUT ...] OUTPUT
        [--eligible positive|any] [--on-malformed drop|fail]
        [--stage-dir DIR [--pairs-per-row N]] [--seed TEXT]

or, on a cluster, ``spark-submit favorank/__main__.py ...`` with the package
on the Python path of the driver and executors (``--py-files``).  Exits 0 on
success and 1 on failure.
"""

from __future__ import annotations

import argparse
import sys

from favorank.plans.file_jobs import MALFORMED_POLICIES, run_report_job
from favorank.session import build_session


def parse_args(argv):
    p = argparse.ArgumentParser(prog="favorank", description=__doc__.splitlines()[0])
    p.add_argument("paths", nargs="+", help="input paths, then the output directory")
    p.add_argument("--eligible", choices=("positive", "any"), default="positive")
    p.add_argument("--on-malformed", choices=MALFORMED_POLICIES, default="fail")
    p.add_argument("--stage-dir", default=None)
    p.add_argument("--pairs-per-row", type=int, default=None,
                   help="with --stage-dir, split each movie's nested ratings over rows of about N pairs")
    p.add_argument("--seed", default=None)
    args = p.parse_args(argv)
    if len(args.paths) < 2:
        p.error("give at least one input path and the output directory")
    return args


def main(argv=None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("favorank-report")
    return run_report_job(spark, args.paths[:-1], args.paths[-1], eligible=args.eligible,
                          on_malformed=args.on_malformed, stage_dir=args.stage_dir,
                          seed=args.seed, pairs_per_row=args.pairs_per_row)


if __name__ == "__main__":
    sys.exit(main())
