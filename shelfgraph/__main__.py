"""Entry point for ``python -m shelfgraph`` and ``spark-submit``."""

from shelfgraph.cli import main

if __name__ == "__main__":
    main()
