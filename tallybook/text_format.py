"""Conventions of the export text format."""

# The export writes this word into text cells to mean "no value".
NULL_MARKER = "NULL"
