"""Load, validate and analyse a port's sea-voyage star schema with Apache Spark."""

__version__ = "0.1.0"
