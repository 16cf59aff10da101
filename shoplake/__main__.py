"""Command line: ``python -m shoplake <job> <source_dir> <out_dir> [--master local[8]]``.

Jobs: logs, changes, dimensions, facts, summaries, profiles, moderation, all.
"""

from __future__ import annotations

import argparse

from shoplake.plans.jobs import JOBS
from shoplake.session import build_session, checkpoint_dir


def main() -> None:
    parser = argparse.ArgumentParser(prog="shoplake", description="Build the retail warehouse layers.")
    parser.add_argument("job", choices=sorted(JOBS) + ["all"])
    parser.add_argument("source_dir", help="folder of landed topics and lookup tables (<name>.parquet)")
    parser.add_argument("out_dir", help="warehouse output folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="used only when the cluster sets no spark.checkpoint.dir")
    args = parser.parse_args()
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_dir(spark, args.checkpoint_dir)
    names = sorted(JOBS) if args.job == "all" else [args.job]
    for name in names:
        JOBS[name](spark, args.source_dir, args.out_dir)
    spark.stop()


if __name__ == "__main__":
    main()
