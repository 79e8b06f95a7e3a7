"""CLI entry point for ``python -m moodmill`` and ``spark-submit``."""

from moodmill.cli import main

if __name__ == "__main__":
    main()
