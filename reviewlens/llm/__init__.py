"""Operators that turn raw pages and documents into training data for language models.

``jobs`` applies each operator to the tables in a data directory. See this package's ``README.md`` for usage.
Nothing else in the library depends on this subpackage.
"""
