"""Command-line entry point for the corpus jobs: ``python -m tierfit.llm JOB DATA``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tierfit import cli
from tierfit.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    parser = argparse.ArgumentParser(
        "python -m tierfit.llm",
        description="Prepare text for training language models.",
    )
    cli.run_command(parser, cli.discover_jobs([jobs]), argv)


if __name__ == "__main__":
    main()
