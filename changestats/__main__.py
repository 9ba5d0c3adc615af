"""CLI entry point for ``python -m changestats`` and ``spark-submit``."""

from changestats.cli import main

if __name__ == "__main__":
    main()
