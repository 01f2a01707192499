"""Entry point for ``python -m visitcast``."""

from visitcast.cli import main

main()
