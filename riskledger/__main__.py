"""CLI entry point for ``python -m riskledger`` and ``spark-submit``."""

from riskledger.cli import main

if __name__ == "__main__":
    main()
