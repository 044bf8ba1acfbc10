"""Run one corpus job: ``python -m review_aspects.llm JOB --data FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from review_aspects.llm import jobs
from review_aspects.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.document_quality,
        jobs.document_secrets,
        jobs.document_toxicity,
        jobs.document_groups,
        jobs.document_languages,
        jobs.document_perplexity,
        jobs.document_contamination,
        jobs.token_file_index,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m review_aspects.llm")
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", help="new Parquet folder; by default the result is shown"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    result = _JOBS[args.job](build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
