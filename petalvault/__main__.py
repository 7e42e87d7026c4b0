"""Entry point for ``python -m petalvault`` and ``spark-submit``."""

from petalvault.cli import main

if __name__ == "__main__":
    main()
