"""CLI entry point. Run with ``python -m feedgauge`` or ``spark-submit feedgauge/__main__.py``."""

from feedgauge.cli import main

if __name__ == "__main__":
    main()
