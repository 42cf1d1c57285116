"""Run one training-data job: ``python -m scoreloom.llm JOB --input FOLDER --output FOLDER``."""

import argparse

from scoreloom.llm import jobs
from scoreloom.runtime.session import start_session
from scoreloom.sinks.tables import write_table

# These jobs also save their fitted model to the output directory.
_FITTING_JOBS = (jobs.embedding_codes, jobs.whitened_embeddings, jobs.url_verdicts)
_JOBS = (
    jobs.bpe_round_trip,
    jobs.document_languages,
    jobs.packed_tokens,
    jobs.document_licences,
    jobs.personal_data,
    jobs.repeated_passages,
    jobs.exact_duplicates,
    jobs.source_mix,
    jobs.near_duplicates,
    jobs.nearest_embeddings,
    *_FITTING_JOBS,
)


def main() -> None:
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(prog="scoreloom.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--input", required=True, help="the folder with the job's table"
    )
    parser.add_argument("--output", required=True, help="where its result is written")
    args = parser.parse_args()
    job = jobs_by_name[args.job]
    options = {"model_dir": args.output} if job in _FITTING_JOBS else {}
    write_table(
        job(start_session(args.job), args.input, **options), args.output, args.job
    )


if __name__ == "__main__":
    main()
