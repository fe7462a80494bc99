"""Clean flat files, load them into star schemas and run analytical queries on Spark."""

__version__ = "0.1.0"
