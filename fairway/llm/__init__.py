"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator as functions on DataFrames, and the job that applies it to
its table under a data folder.
"""
