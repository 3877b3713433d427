"""Operators that prepare text corpora for language-model training.

Deduplication, decontamination, filtering, language identification, token
accounting and packing, each a function from DataFrames to a DataFrame.
"""
