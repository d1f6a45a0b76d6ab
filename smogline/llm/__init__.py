"""Operators that prepare a document corpus for training language models.

Each module offers one operator on DataFrames of texts and a job that applies
it to a table of a folder.  Nothing else in the library imports this package.
"""
