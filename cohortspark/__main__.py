"""CLI entry point for ``python -m cohortspark`` and ``spark-submit``."""

from cohortspark.cli import main

if __name__ == "__main__":
    main()
