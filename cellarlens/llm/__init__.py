"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`cellarlens.llm.jobs` applies them to the corpus
tables of a folder.  Nothing else in the package imports this subpackage.
"""
