"""Shopping-basket analytics and reorder prediction on Apache Spark."""

__version__ = "0.1.0"
