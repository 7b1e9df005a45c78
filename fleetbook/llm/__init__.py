"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``fleetbook.llm.jobs`` applies
them, with production parameters, to the tables of a folder.
"""
