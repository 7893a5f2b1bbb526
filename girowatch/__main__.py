"""Entry point for ``python -m girowatch`` and for ``spark-submit``."""

from girowatch.cli import main

main()
