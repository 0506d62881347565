"""Corpus preparation for language-model training: deduplication, decontamination, filtering and mixing.

Every operator takes and returns DataFrames. Nothing else in the library imports this package.
"""
