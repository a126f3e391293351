"""CLI entry point for `python -m logsieve` and spark-submit."""

from logsieve.cli import main

if __name__ == "__main__":
    main()
