"""Entry point for ``python -m gaugecast`` and for ``spark-submit``."""

from gaugecast.cli import main

if __name__ == "__main__":
    main()
