"""CLI entry point for ``python -m landfall`` and ``spark-submit``."""

from landfall.cli import main

if __name__ == "__main__":
    main()
