"""Readers for landed tables, CSV feeds and workbooks, and result sinks."""
