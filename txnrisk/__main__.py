"""Entry point for ``python -m txnrisk``. Pass this file to ``spark-submit`` as the application."""

from txnrisk.cli import main

main()
