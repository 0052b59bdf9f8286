"""CLI entry point for `python -m staplestat` and `spark-submit`."""

from staplestat.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
