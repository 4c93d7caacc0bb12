"""Run one job from the command line and print or save its result.

    python -m sweepforge <job> <tables-folder> --checkpoint-dir <shared-folder>
        [--output-dir <shared-folder>] [--out <path>]
"""

from __future__ import annotations

import argparse

from .plans.catalog import JOBS
from .plans.prepare import OUTPUT_SETTING
from .session import build_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="sweepforge")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("root", help="folder of <table>.parquet tables")
    p.add_argument("--checkpoint-dir", help="shared folder for lineage cuts and intermediate tables")
    p.add_argument("--output-dir", help="shared folder in which jobs keep their tables and progress, "
                   "to go on there in a later session")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--shuffle-partitions", type=int, default=8)
    p.add_argument("--out", help="write the result here as Parquet instead of printing it")
    a = p.parse_args(argv)
    spark = build_session(a.master, a.shuffle_partitions, checkpoint_dir=a.checkpoint_dir,
                          extra_conf={OUTPUT_SETTING: a.output_dir} if a.output_dir else None)
    df = JOBS[a.job](spark, a.root)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
