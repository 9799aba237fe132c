"""Entry point for ``python -m basketlab`` and ``spark-submit``."""

from basketlab.cli import main

if __name__ == "__main__":
    main()
