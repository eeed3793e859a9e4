"""Entry point for ``python -m millgain`` and ``spark-submit``."""

from millgain.cli import main

if __name__ == "__main__":
    main()
