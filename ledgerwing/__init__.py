"""Spark jobs and operators for retail invoice and flight summary feeds."""

__version__ = "0.1.0"
