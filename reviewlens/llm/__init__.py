"""Operators that prepare large text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
:mod:`reviewlens.llm.queries` applies them to a folder of tables. Nothing
outside this package depends on it.
"""
