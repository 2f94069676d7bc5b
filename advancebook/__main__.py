"""Entry point for ``python -m advancebook`` and spark-submit."""

from advancebook.cli import main

if __name__ == "__main__":
    main()
