"""Preparation of text corpora for training: quality, safety, deduplication, formatting, mixing.

Every operator takes DataFrames and the names of the columns it reads, and returns only its own
columns beside the identifier, so extra columns of the input never clash with its results.
"""
