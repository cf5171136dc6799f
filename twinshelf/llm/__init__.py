"""Prepare language model training data from a document corpus.

Operators take a DataFrame with `doc_id` and `text` columns; `queries` applies each to a directory of tables.
Nothing else in the library depends on this package.
"""
