"""Command-line entry point for ``python -m tierwise.llm``."""

from tierwise.llm.cli import main

main()
