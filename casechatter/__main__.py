"""CLI entry point for ``python -m casechatter`` and ``spark-submit``."""

from casechatter.cli import main

if __name__ == "__main__":
    main()
