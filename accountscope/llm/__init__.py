"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, URLs or
conversations; ``jobs`` applies them to the tables of a data folder.
"""
