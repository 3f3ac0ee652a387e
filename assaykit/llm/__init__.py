"""Prepare text corpora and embeddings for training language models.

Document tables require ``doc_id`` and ``text`` columns, plus ``source`` for data mixing. Vector
tables require ``vec_id`` and ``embedding``. Extra columns are allowed under any name: operators
ignore them, or pass them through when returning whole documents. Empty input produces an empty
result.

Nothing else in the library imports this package.
"""
