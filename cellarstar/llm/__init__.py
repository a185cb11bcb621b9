"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` applies them, with production settings, to the tables of a data
folder.  Nothing outside this package imports it.
"""
