"""Run one batch job over a folder of landed tables and write its result.

    python -m blotter.plans <job> <tables-folder> <output-path>

``job`` is a function name of :mod:`blotter.plans.reports`,
:mod:`blotter.plans.files` or :mod:`blotter.plans.results`, such as
``monthly_stats`` or ``share_alerts``.  The result replaces whatever is at
``output-path`` (Parquet).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from blotter.plans import files, reports, results

MODULES = (reports, files, results)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 1
    name, folder, output = argv
    spark = SparkSession.builder.appName(f"blotter-{name}").getOrCreate()
    job(name)(spark, folder).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
