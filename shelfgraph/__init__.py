"""Load product and review documents into a property graph held in Spark tables, and query it."""

__version__ = "0.1.0"
