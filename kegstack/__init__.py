"""Bronze, silver and gold layers for a brewery directory, built on PySpark."""

__version__ = "0.1.0"
