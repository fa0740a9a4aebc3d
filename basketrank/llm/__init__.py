"""Operators that prepare text corpora for model training.

Each module holds one operator on plain DataFrames (documents with an id and a
text column, or vectors) and the query that applies it to the stored tables.
"""
