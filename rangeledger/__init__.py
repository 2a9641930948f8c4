"""Spark jobs for a service desk that refunds prepaid cards tracked by serial number range."""

__version__ = "0.1.0"
