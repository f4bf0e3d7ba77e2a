"""Operators that prepare text for training language models.

Each module holds one operator and the query that applies it to the whole of
its table.  Operators take DataFrames and keep only the columns they name, so
further columns never clash with theirs.
"""
