"""Entry point for ``python -m tokenloom`` and ``spark-submit``."""

from tokenloom.cli import main

if __name__ == "__main__":
    main()
