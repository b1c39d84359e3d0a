"""Road collision warehouse, analytics and severity model lifecycle on Apache Spark."""

__version__ = "0.1.0"
