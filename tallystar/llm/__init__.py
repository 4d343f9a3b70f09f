"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its document operators read ``doc_id`` (an integer) and
``text``. Other columns are ignored or passed through, and output columns overwrite input columns of the same name.
"""
