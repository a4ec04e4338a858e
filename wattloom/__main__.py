"""CLI entry point. Run ``python -m wattloom`` or pass this file to ``spark-submit``."""

from wattloom.cli import main

if __name__ == "__main__":
    main()
