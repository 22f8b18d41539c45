"""Operators that prepare large text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` binds them to the
tables of a data folder. Nothing else in the library imports this package.
"""
