"""Operators that prepare a text corpus for language-model training.

They work on a ``documents`` table (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) and on the tables beside it.  Nothing else in the
library depends on this subpackage.
"""
