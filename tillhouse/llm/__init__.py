"""Operators that turn a text corpus into training data for language models.

They read fixed column names, mostly ``doc_id`` and ``text``. Other columns are ignored, so they
cannot cause name collisions. Nothing else in the library imports this package.
"""
