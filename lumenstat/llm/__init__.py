"""Preparing text corpora for training language models.

Each module holds one operator, a function from DataFrames to a DataFrame;
:mod:`lumenstat.llm.jobs` applies them to whole tables.
"""
