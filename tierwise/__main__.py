"""Entry point for ``python -m tierwise`` and ``spark-submit``."""

from tierwise.cli import main

main()
