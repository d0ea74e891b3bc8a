"""Run one job from the command line and store or show its result.

    python -m millwright maintenance_alerts --root /data/tables --as-of "2025-03-17 06:00:00"
    python -m millwright conform_jobs --root /data/tables --out /data/out/conformed

Options after the job name map to the job's keyword arguments
(``--as-of`` becomes ``as_of``).  Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from millwright.plans import analysis, catalog, cleaning, reports, sync

MODULES = (reports, cleaning, catalog, sync, analysis)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m millwright", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("--root", required=True, help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    known, extra = parser.parse_known_args(argv)
    options = {}
    for i in range(0, len(extra), 2):
        if not extra[i].startswith("--") or i + 1 >= len(extra):
            raise SystemExit(f"options come as --name value pairs: {extra[i:]}")
        options[extra[i][2:].replace("-", "_")] = _value(extra[i + 1])
    spark = SparkSession.builder.appName(f"millwright-{known.job}").getOrCreate()
    result = find_job(known.job)(spark, known.root, **options)
    if isinstance(result, dict):
        for name, df in result.items():
            print(f"== {name}")
            df.show(known.rows, truncate=False)
    elif known.out:
        result.write.mode("overwrite").parquet(known.out)
    else:
        result.show(known.rows, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
