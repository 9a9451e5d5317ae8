"""Turn web-server access logs into request, session and feature tables with PySpark."""

__version__ = "0.1.0"
