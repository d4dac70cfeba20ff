"""Preparation of training corpora: language, near-duplicates, benchmark
leaks, source mixing, token files, web text, secrets and vector groups.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder.
"""
