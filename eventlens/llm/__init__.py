"""Preparation of language-model training text: cleaning, deduplication, mixing and formatting.

Every operator takes DataFrames and returns DataFrames.  Texts are handled whole,
nulls count as empty texts, and a column of the input whose name an operator
needs for its own output is replaced by that output.
"""
