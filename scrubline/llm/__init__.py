"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and a ready-to-run job over a folder of
tables. ``packed`` is the shared view of a batch of texts as one array of bytes.
"""
