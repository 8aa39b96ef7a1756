"""Preprocessing of text corpora and embeddings for language model training.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and
``embedding``. Operators that transform text preserve all other columns; the rest ignore them.
"""
