"""Operators that prepare text and vectors for training large language models.

Each module is one operator over DataFrames plus the job that applies it to the
``documents``, ``embeddings`` or ``pages`` table of a folder.
"""
