"""Entry point for ``python -m askwave`` and ``spark-submit askwave/__main__.py``."""

from askwave.cli import main

if __name__ == "__main__":
    main()
