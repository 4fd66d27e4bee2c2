"""Entry point for ``python -m clusterwatch`` and ``spark-submit``."""

from clusterwatch.cli import main

if __name__ == "__main__":
    main()
