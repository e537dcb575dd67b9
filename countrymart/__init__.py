"""A country-indicator warehouse on Apache Spark.

The library reconciles GDP, population and quality-of-life sources, loads them into a star schema
and runs reports against it. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
