"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents or pages; `jobs`
runs them over a folder of input tables.
"""
