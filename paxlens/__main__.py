"""Entry point for ``python -m paxlens`` and ``spark-submit``."""

from paxlens.cli import main

if __name__ == "__main__":
    main()
