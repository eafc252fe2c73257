"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
standard tables of a folder. Nothing else in the library imports this package.
"""
