"""Operators that turn a crawled text corpus into training data.

Each module holds one operator with a general interface: it takes DataFrames
and parameters and returns DataFrames or writes files. ``queries`` applies the
operators to the tables ``documents``, ``pages`` and ``embeddings`` of a data
folder. Nothing outside this package imports it.
"""
