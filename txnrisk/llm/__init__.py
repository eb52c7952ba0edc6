"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. See its ``README.md`` for the operators.
"""
