"""Run one job from the command line.

    python -m starmart                          # list the jobs
    python -m starmart JOB SOURCE_DIR [OUTPUT]  # run JOB over a folder of parquet tables

With OUTPUT the result is written to that new folder as parquet; otherwise its first rows
are shown.
"""

from __future__ import annotations

import sys

from starmart.plans import current_report, customers, history, ingest, landing, products, refresh, reports, silver, star, warehouse

MODULES = (reports, current_report, customers, products, history, landing, silver, star, warehouse, ingest, refresh)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if len(argv) < 2 or argv[0] not in available:
        print("jobs:", ", ".join(sorted(available)))
        return 0 if not argv else 2
    from starmart.session import build_session

    spark = build_session(f"starmart-{argv[0]}")
    result = available[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
