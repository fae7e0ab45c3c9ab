"""Readers for stored tables, file directories, line streams and topics."""

from streamtables.sources.tables import read_table, stream_table
from streamtables.sources.files import read_files, read_lines, read_topic

__all__ = ["read_table", "stream_table", "read_files", "read_lines", "read_topic"]
