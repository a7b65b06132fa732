"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents, conversations or
vectors; :mod:`souk.llm.jobs` runs them over a table folder. Nothing else in
the library imports this package.
"""
