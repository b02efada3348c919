"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to the standard tables.  Nothing else in the library imports this package.
"""
