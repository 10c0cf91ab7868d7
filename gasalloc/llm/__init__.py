"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents. Null text is treated as an empty string, and invalid UTF-8
bytes as U+FFFD. Operators that add columns preserve all rows and overwrite existing columns with
the same names. :mod:`gasalloc.llm.jobs` applies each operator to a directory of tables.
"""
