"""Entry point for `python -m cratecast`."""

from cratecast.cli import main

main()
