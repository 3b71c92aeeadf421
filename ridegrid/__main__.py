"""CLI entry point for ``python -m ridegrid`` and ``spark-submit``."""

from ridegrid.cli import main

if __name__ == "__main__":
    main()
