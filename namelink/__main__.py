"""CLI entry point for `python -m namelink` and spark-submit."""

from namelink.cli import main

if __name__ == "__main__":
    main()
