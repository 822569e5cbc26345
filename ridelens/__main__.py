"""Entry point for ``python -m`` and ``spark-submit``."""

from ridelens.cli import main

if __name__ == "__main__":
    main()
