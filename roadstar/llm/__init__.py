"""Preparing text corpora for language-model training: scoring, filtering, deduplicating, mixing and writing documents.

Each module holds one operator, which takes DataFrames and parameters, and the query that applies
it to a folder of tables. ``shared``, ``words``, ``groups`` and ``components`` hold what several
operators use.
"""
