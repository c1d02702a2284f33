"""CLI entry point for ``python -m wordtrail`` and ``spark-submit``."""

from wordtrail.cli import main

if __name__ == "__main__":
    main()
