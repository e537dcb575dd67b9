"""CLI entry point. Run ``python -m countrymart``, or pass this file to ``spark-submit``."""

from countrymart.cli import main

if __name__ == "__main__":
    main()
