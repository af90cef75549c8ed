"""Load, maintain and analyse e-commerce clickstream data in a star schema with Spark."""

__version__ = "0.1.0"
