"""Entry point for ``python -m crmweave`` and for spark-submit."""

from crmweave.cli import main

if __name__ == "__main__":
    main()
