"""Entry point for ``python -m reeltag`` and for ``spark-submit``."""

from reeltag.cli import main

if __name__ == "__main__":
    main()
