"""CLI entry point for ``python -m doctriage`` and ``spark-submit``."""

from doctriage.cli import main

if __name__ == "__main__":
    main()
