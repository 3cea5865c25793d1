"""CLI entry point for ``python -m ratingflow`` and ``spark-submit``."""

from ratingflow.cli import main

if __name__ == "__main__":
    main()
