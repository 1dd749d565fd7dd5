"""Build fact tables, data marts and reports from web analytics event exports with Apache Spark."""

__version__ = "0.1.0"
