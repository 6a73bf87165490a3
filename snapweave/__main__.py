"""Entry point for ``python -m snapweave`` and for ``spark-submit``."""

from snapweave.cli import main

if __name__ == "__main__":
    main()
