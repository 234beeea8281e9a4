"""Readers for the input tables and parsers that turn export files into rows."""
