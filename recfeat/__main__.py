"""Entry point for ``python -m recfeat``."""

from recfeat.cli import main

main()
