"""Readers and writers: delimited text, plain text, code-page exports and catalog tables."""
