"""CLI for the corpus jobs: ``python -m claimtally.llm <job> --input DIR --output DIR``."""

import sys
from collections.abc import Sequence

from claimtally import cli
from claimtally.llm import jobs

_JOBS = (
    jobs.url_filter,
    jobs.license_scan,
    jobs.personal_data,
    jobs.toxicity_scores,
    jobs.pseudo_likelihood,
    jobs.exact_dedup,
    jobs.near_dedup,
    jobs.source_mix,
    jobs.bpe_round_trip,
    jobs.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the corpus jobs."""
    jobs_by_name = {job.__name__: job for job in _JOBS}
    return cli.run(
        cli.build_parser(
            jobs_by_name, "python -m claimtally.llm", "Prepare a text corpus on Spark."
        ),
        argv,
    )


if __name__ == "__main__":
    sys.exit(main())
