"""Preparation of text collections for training language models.

Each module holds one operator and the query that applies it to the tables of a
folder.  Nothing else in the library imports this package.
"""
