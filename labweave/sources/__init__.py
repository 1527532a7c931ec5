"""Readers and writers: lab tables with declared schemas, landed JSON payloads, sinks."""

from labweave.sources.tables import read_table

__all__ = ["read_table"]
