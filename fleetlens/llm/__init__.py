"""Operators for preparing text corpora: deduplication, mixing, scoring, tokenising, packing, archives.

Each module holds one operator as functions from DataFrames to DataFrames. ``jobs`` applies
them to the tables of a corpus folder.
"""
