"""Entry point for `python -m tickerlake`."""

from tickerlake.cli import main

main()
