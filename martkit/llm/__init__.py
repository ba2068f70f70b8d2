"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns a DataFrame;
:mod:`martkit.llm.jobs` applies them to a folder of tables.
"""
