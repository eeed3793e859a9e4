"""Operators that prepare a corpus of documents for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Either may be null, and rows may be duplicated;
each operator documents how it handles these cases. Nothing else in the library depends on this package.
"""
