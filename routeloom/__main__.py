"""Entry point for ``python -m routeloom`` and ``spark-submit``."""

from routeloom.cli import main

if __name__ == "__main__":
    main()
