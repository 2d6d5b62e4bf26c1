"""Scans of landed feeds and stored tables."""

from equiscan.sources.tables import read_landed, read_or_empty, table_path

__all__ = ["read_landed", "read_or_empty", "table_path"]
