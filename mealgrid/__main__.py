"""The entry point for ``python -m mealgrid`` and ``spark-submit``."""

from mealgrid.cli import main

if __name__ == "__main__":
    main()
