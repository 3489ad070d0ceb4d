"""Declared schemas, feed readers and table writers."""

from spark_marts.sources import feeds, schemas, sinks

__all__ = ["feeds", "schemas", "sinks"]
