"""CLI entry point for ``python -m tierfit`` and ``spark-submit``."""

from tierfit.cli import main

if __name__ == "__main__":
    main()
