"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables in a data
directory. See this package's ``README.md`` for an overview. Nothing else in the library depends on
this package.
"""
