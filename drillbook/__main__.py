"""Entry point for ``python -m drillbook`` and for ``spark-submit``."""

from drillbook.cli import main

if __name__ == "__main__":
    main()
