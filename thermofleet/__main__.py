"""CLI entry point for ``python -m thermofleet`` and ``spark-submit``."""

from thermofleet.cli import main

main()
