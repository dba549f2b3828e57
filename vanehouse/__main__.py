"""Entry point for ``python -m vanehouse`` and ``spark-submit``."""

from vanehouse.cli import main

if __name__ == "__main__":
    main()
