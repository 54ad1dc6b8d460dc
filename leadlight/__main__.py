"""Entry point for `python -m leadlight` and spark-submit."""

from leadlight.cli import main

main()
