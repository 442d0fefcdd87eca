"""Run one lakeforge job from the command line.

    python -m lakeforge JOB DATA_DIR [--out PATH] [--show N]

JOB is the name of a function in ``lakeforge.plans`` (for example
``refresh_all``, ``train_type_classifier``, ``class_profile``,
``score_request_table``); DATA_DIR holds the input tables.  The result is
written as Parquet to PATH, or shown.  The session comes from spark-submit or
``pyspark`` settings; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse

from lakeforge.plans import (crawl_jobs, model_jobs, refresh, reports, request_jobs, scoring_jobs,
                             search_jobs, stream_jobs)
from lakeforge.session import build_session

MODULES = (refresh, crawl_jobs, reports, request_jobs, model_jobs, scoring_jobs, search_jobs, stream_jobs)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeforge")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
