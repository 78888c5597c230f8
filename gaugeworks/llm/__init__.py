"""Preparation of text corpora: duplicates, quality, personal data, mixing, tokens.

Every operator takes and returns DataFrames; ``jobs`` applies them to a
folder of tables.  Nothing outside this subpackage imports it.
"""
