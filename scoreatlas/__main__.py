"""Entry point for ``python -m scoreatlas`` and ``spark-submit``."""

from scoreatlas.cli import main

if __name__ == "__main__":
    main()
