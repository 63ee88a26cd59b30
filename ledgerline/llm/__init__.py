"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and, below it, the job that applies
the operator to the tables of a data folder.
"""
