"""Entry point for ``python -m ledgerwing`` and for ``spark-submit``."""

from ledgerwing.cli import main

if __name__ == "__main__":
    main()
