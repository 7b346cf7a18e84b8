"""CLI entry point for ``python -m fleetloom`` and ``spark-submit fleetloom/__main__.py``."""

from fleetloom.cli import main

if __name__ == "__main__":
    main()
