"""Corpus preparation for language-model training: filters, de-duplication, formatting, mixing.

Each module is one operator that takes and returns DataFrames, plus the job
that applies it to the tables of a data folder.
"""
