"""Prepare text corpora for language model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in
the library depends on this package.
"""
