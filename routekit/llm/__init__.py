"""Preparing text corpora for language-model training: search, tokenizing, filtering, deduplication, packing.

Each module holds one operator, a function from DataFrames to DataFrames;
``jobs`` applies them to the tables of a folder.  Nothing else in the library
depends on this subpackage.
"""
