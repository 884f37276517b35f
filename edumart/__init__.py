"""A PySpark warehouse for online-learning data: staging, a star schema, marts and reports."""

__version__ = "0.1.0"
