"""Entry point script for ``spark-submit``, which cannot run a module directly."""

from recfeat.cli import main

main()
