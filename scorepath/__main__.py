"""CLI entry point for ``python -m scorepath`` and ``spark-submit``."""

from scorepath.cli import main

if __name__ == "__main__":
    main()
