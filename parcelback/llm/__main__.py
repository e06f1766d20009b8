"""Run a corpus job from the command line: `python -m parcelback.llm JOB DATA_DIR [--result DIR]`."""

from collections.abc import Sequence

from parcelback import cli
from parcelback.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.run_cli(
        cli.get_module_jobs(jobs),
        "parcelback.llm",
        "Prepare text corpora for training language models.",
        argv,
    )


if __name__ == "__main__":
    main()
