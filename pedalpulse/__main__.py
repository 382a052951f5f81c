"""CLI entry point for ``python -m pedalpulse`` and ``spark-submit``."""

from pedalpulse.cli import main

if __name__ == "__main__":
    main()
