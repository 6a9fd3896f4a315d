"""CLI entry point for ``python -m isohyet`` and ``spark-submit``."""

from isohyet.cli import main

if __name__ == "__main__":
    main()
