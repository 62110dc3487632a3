"""Run a batch job from the command line.

    python -m keyspan <job> <logs folder> <output folder>

``job`` is one of word_count, favourite_colour, colour_aggregates, bank_balance,
enrichment, tier_revenue and erasure.
"""

from __future__ import annotations

import sys

from keyspan.plans.jobs import JOBS
from keyspan.session import build_local_session


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    job, logs, out = argv
    spark = build_local_session(f"keyspan-{job}")
    for name, path in JOBS[job](spark, logs, out).items():
        print(f"{name}: {path}")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
