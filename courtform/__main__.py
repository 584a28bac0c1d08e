"""CLI entry point for ``python -m courtform`` and ``spark-submit``."""

from courtform.cli import main

main()
