"""Entry point for ``python -m airlag`` and for ``spark-submit``."""

from airlag.cli import main

if __name__ == "__main__":
    main()
