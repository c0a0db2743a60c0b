"""Operators that turn crawled documents into training data for language models.

A document is a row with `doc_id` and `text` columns. Operators that add columns preserve the others and overwrite any
with the same name; operators that return their own schema ignore extra columns. Empty input produces empty output, and
text is never truncated. Nothing else in the library depends on this subpackage.
"""
