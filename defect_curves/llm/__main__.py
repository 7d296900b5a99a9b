"""Run one corpus job from a shell or through spark-submit, and save its result."""

import argparse
from collections.abc import Sequence

from defect_curves.llm.queries import JOBS
from defect_curves.session import session_builder
from defect_curves.sources.results import save_result


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="defect_curves.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder of results")
    parser.add_argument(
        "--vocabulary", help="for the jobs that encode: a tokenizers JSON file"
    )
    parser.add_argument(
        "--archive-dir", help="for archived_pages: the folder of the new archive"
    )
    options = {
        name: value for name, value in vars(parser.parse_args(argv)).items() if value
    }
    job_name, data_dir, output_dir = (
        options.pop(name) for name in ("job", "data", "output")
    )

    spark = session_builder().getOrCreate()
    save_result(
        spark, output_dir, job_name, rows=jobs[job_name](spark, data_dir, **options)
    )


if __name__ == "__main__":
    main()
